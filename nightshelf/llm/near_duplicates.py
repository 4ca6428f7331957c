"""Group near-duplicate texts using locality-sensitive hashing (LSH) on SetSketch registers.

1. Identical texts collapse into one node, and nodes that match in a register band share a bucket.
2. A bucket's pivot is its most central node, and a pivot's star contains all nodes in its buckets.
   Each node's similarity to the pivot is estimated from sketches, then verified on the texts. This
   resolves most of a star in linear time, regardless of its size.
3. Oversized stars are pruned of nodes that provably have no further edges. The rest are compared as
   compact bitmaps, and each is verified against its nearest neighbors. Only nodes with more
   candidates than the neighbor limit remain in the star.
4. Stars that still span multiple groups are searched exhaustively, in tiles of bounded size. The
   largest group is never compared with itself, and a tile emits only edges that merge two groups.
5. The result is the connected components of all edges.

Bucket sizes are not capped. Two steps remain quadratic: comparing the bitmaps of an oversized star,
and comparing the texts of large groups that miss the threshold too narrowly for bitmaps to detect.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import BloomFilterLookup, unused_name
from nightshelf.llm.parities import bitmaps, closest_partners
from nightshelf.llm.shingles import MANY_GROUPS, SimilarityConfig
from nightshelf.llm.tasks import apply_text_udf, utf8
from nightshelf.operators.columns import aggregate
from nightshelf.operators.graph import connected_components
from nightshelf.storage.scratch import WorkingTable, materialize

TILE_SHINGLES = 1 << 16

# Fixed weight added to each node's shingle count, which bounds the number of nodes per tile.
_NODE_WEIGHT = 256
# A bitmap tile covers this many times as many shingles as a text tile.
_BITMAP_GAIN = 32
_NEAREST = 4
_LINKS = "src long, dst long"
_SKETCH_SLICE_BYTES = 1 << 18


def near_duplicate_groups(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the key, `n_shingles`, `component_id` and `kept` flag for each row.

    The component ID is the smallest key in the connected component, and the row with that key is
    kept. Null texts and texts without words match nothing. Texts are never truncated. Rows with
    duplicate keys are evaluated individually; a null key never identifies a component and is never
    kept. Other columns are ignored, and empty input returns no rows.
    """
    members = _NearDuplicateSearch(rows, key, text, similarity, tile_shingles).members()
    kept_expr = "coalesce(key = component_id, false) AS kept"
    return members.selectExpr(
        f"key AS {quoted(key)}", "size AS n_shingles", "component_id", kept_expr
    )


def drop_near_duplicates(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per group, plus every row without words, preserving all columns.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by the smallest
    text digest, then arbitrarily.
    """
    members = (
        _NearDuplicateSearch(rows, key, text, similarity, TILE_SHINGLES)
        .members()
        .filter("size > 0")
    )
    # Avoid skew: aggregating right after the digest join keeps a large duplicate group in one task.
    members = materialize(members, "judged-rows")
    counts = aggregate(
        members, ["key", "digest"], stays="any(leads)", copies="count(*)"
    )
    duplicates = materialize(counts.filter("copies > 1 OR NOT stays"), "duplicates")
    match_col = unused_name("duplicate")
    join_keys = [F.col(quoted(key)), _digest(utf8(text))]
    lookup = BloomFilterLookup(duplicates, ["key", "digest"])
    unmatched = (
        lookup.attach(rows, join_keys, match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )
    if duplicates.filter("stays").isEmpty():
        return unmatched
    leader_rows = BloomFilterLookup(
        duplicates.filter("stays"), ["key", "digest"]
    ).matches(rows, join_keys, match_col)
    return unmatched.union(leader_rows.dropDuplicates([match_col]).drop(match_col))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class _NearDuplicateSearch:
    """A single near-duplicate search and its intermediate working tables."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        text: str,
        similarity: SimilarityConfig,
        tile_shingles: int,
    ) -> None:
        self._spark = rows.sparkSession
        self._similarity = similarity
        self._tile_shingles = tile_shingles
        self._tables: list[WorkingTable] = []
        self._texts = rows.select(
            F.col(quoted(key)).alias("key"), utf8(text).alias("text")
        )

    def members(self) -> DataFrame:
        """Return each row's `key`, `digest`, shingle set `size`, `component_id` and `leads` flag."""
        sketches = self._store(self._sketched(), "sketches")
        rows = materialize(
            sketches.select("key", "digest", "sketch.size"), "sketched-rows"
        )
        deduplicated = aggregate(
            sketches.filter("sketch.size > 0"),
            ["digest"],
            key="min(key)",
            sketch="first(sketch)",
        )
        nodes = self._store(
            deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        node_groups = nodes.drop("sketch").join(self._groups(nodes), "node", "left")
        node_groups = self._store(node_groups, "grouped-nodes")
        sort_key = "struct(key IS NULL AS keyless, key, digest)"
        leaders = aggregate(
            node_groups.filter("group IS NOT NULL"),
            ["group"],
            leader=f"min({sort_key})",
        )
        clustered = node_groups.join(self._store(leaders, "leaders"), "group").select(
            "digest", "leader"
        )
        singletons = node_groups.filter("group IS NULL").selectExpr("digest", sort_key)
        components = materialize(clustered.union(singletons), "components")
        for table in self._tables:
            table.drop()
        return rows.join(components, "digest", "left").selectExpr(
            *rows.columns,
            "IF(size > 0, leader.key, key) AS component_id",
            "leader.key <=> key AND leader.digest <=> digest AS leads",
        )

    def _store(self, rows: DataFrame, label: str) -> DataFrame:
        self._tables.append(WorkingTable(rows, label))
        return self._tables[-1].rows

    def _sketched(self) -> DataFrame:
        schema = "struct<size: long, registers: binary>"
        sketch = apply_text_udf(
            self._spark, self._similarity.sketches, schema, "text", _SKETCH_SLICE_BYTES
        )
        digest = _digest(F.col("text"))
        return self._texts.select("key", digest.alias("digest"), sketch.alias("sketch"))

    def _groups(self, nodes: DataFrame) -> DataFrame:
        """Return the `group` of every `node` that has at least one edge."""
        stars = self._stars(nodes)
        endpoints = stars.selectExpr("explode(array(node, pivot)) AS node").distinct()
        candidates = self._with_texts(nodes.join(endpoints, "node"))
        pivot_edges = self._verified(stars.select("node", "pivot"), candidates)
        # Nodes linked to the same pivot are connected, which is all a group requires at this stage.
        linked = stars.join(pivot_edges.toDF("node", "pivot"), ["node", "pivot"])
        groups = aggregate(
            linked, ["node"], group="max(struct(centrality, pivot)).pivot"
        )
        members = stars.join(groups, "node", "left")
        members = members.withColumn("group", F.coalesce("group", "node"))

        edges = pivot_edges
        unresolved = self._tiled(members, self._tile_shingles)
        oversized = unresolved.filter("tiles > 2")
        if not oversized.isEmpty():
            eligible = self._linkable(oversized, candidates)
            edges, remaining = self._link_nearest(eligible, candidates, edges)
            retiled = self._tiled(remaining, self._tile_shingles)
            unresolved = unresolved.filter("tiles <= 2").union(retiled)
        tile_pairs = self._meetings(unresolved, candidates, "sketch, text")
        new_edges = tile_pairs.mapInArrow(self._similarity.spanning_links, _LINKS)
        return connected_components(edges.union(new_edges)).selectExpr(
            "node", "group_id AS group"
        )

    def _verified(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return edges for the node pairs that pass the similarity check."""

        def select_side(join_key: str, alias: str) -> DataFrame:
            return candidates.selectExpr(f"node AS {join_key}", f"struct(*) AS {alias}")

        endpoints = pairs.toDF("src", "dst")
        texts = endpoints.join(select_side("src", "one"), "src").join(
            select_side("dst", "other"), "dst"
        )
        return self._store(
            texts.mapInArrow(self._similarity.linked_pairs, _LINKS), "links"
        )

    def _link_nearest(
        self, members: DataFrame, candidates: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add verified nearest-neighbor edges, and also return the members that may have more.

        A pair is skipped only if both nodes exceed the neighbor limit, so only those nodes remain.
        """
        similarity = self._similarity
        members = self._tiled(members, _BITMAP_GAIN * self._tile_shingles)

        def compute_bitmaps(texts: list[bytes]) -> pa.Array:
            return bitmaps(similarity.hashed_shingles(texts))

        bitmap = apply_text_udf(self._spark, compute_bitmaps, "binary", "text").alias(
            "bitmap"
        )
        node_bitmaps = candidates.join(members, "node", "left_semi").select(
            "node", bitmap
        )
        tile_pairs = self._meetings(
            members, self._store(node_bitmaps, "bitmaps"), "size, bitmap"
        )
        search = partial(
            closest_partners, percent=similarity.percent, partners=_NEAREST + 1
        )
        neighbors = tile_pairs.mapInArrow(
            search, "node long, partner long, distance long"
        ).distinct()
        rank_expr = "row_number() OVER (PARTITION BY node ORDER BY distance, hash(node, partner)) place"
        ranked = neighbors.selectExpr("*", rank_expr).filter(f"place <= {_NEAREST + 1}")
        nearest = self._store(ranked, "nearest")

        pairs = nearest.selectExpr(
            "least(node, partner)", "greatest(node, partner)"
        ).distinct()
        edges = edges.union(self._verified(pairs, candidates))
        remaining = members.join(
            nearest.filter(f"place > {_NEAREST}"), "node", "left_semi"
        )
        if remaining.isEmpty():
            return edges, members.limit(0)
        groups = self._store(connected_components(edges).drop("group_size"), "groups")
        regrouped = remaining.join(groups, "node", "left")
        regrouped = regrouped.withColumn("group", F.coalesce("group_id", "node"))
        return groups.toDF("src", "dst"), regrouped

    def _stars(self, nodes: DataFrame) -> DataFrame:
        """Pair each `node` and its `size` with every `pivot` of its buckets and its `centrality`.

        A node's centrality is the total number of nodes across its buckets. It is highest for the
        original text from which the others were edited.
        """
        band_bytes = 2 * self._similarity.band_width
        band_hash = f"xxhash64(band, substr(sketch.registers, band * {band_bytes} + 1, {band_bytes}))"
        band_hashes = (
            f"transform(sequence(0, {self._similarity.bands - 1}), band -> {band_hash})"
        )
        node_buckets = nodes.selectExpr(
            "node", "sketch.size", f"explode({band_hashes}) AS bucket"
        )
        shared_buckets = aggregate(node_buckets, ["bucket"], nodes="count(*)").filter(
            "nodes > 1"
        )
        lookup = BloomFilterLookup(
            self._store(shared_buckets, "shared-buckets"), ["bucket"]
        )
        rank_expr = "struct(sum(shared.nodes) OVER (PARTITION BY node) AS centrality, node AS pivot)"
        matched = lookup.matches(node_buckets, [F.col("bucket")], "shared")
        ranked = matched.selectExpr("*", f"{rank_expr} AS rank")
        buckets = self._store(ranked.drop("shared"), "buckets")
        pivots = self._store(aggregate(buckets, ["bucket"], top="max(rank)"), "pivots")
        stars = buckets.join(pivots, "bucket").select("node", "size", "top.*")
        return self._store(stars.filter("node <> pivot").distinct(), "stars")

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        lookup = BloomFilterLookup(
            self._store(nodes, "bucketed-nodes"), ["key", "digest"]
        )
        matched = lookup.matches(
            self._texts, [F.col("key"), _digest(F.col("text"))], "wanted"
        )
        texts = matched.select("wanted.node", "wanted.sketch", "text").dropDuplicates(
            ["node"]
        )
        return self._store(texts, "candidates")

    def _tiled(self, members: DataFrame, tile_shingles: int) -> DataFrame:
        """Return the members of multi-group stars, each with its `tile` and the star's `tiles` count.

        The first `outer` tiles hold the nodes outside the star's largest group.
        """
        members = self._store(
            members.select("pivot", "node", "size", "group"), "members"
        )
        group_weights = aggregate(
            members, ["pivot", "group"], weight=f"sum(size + {_NODE_WEIGHT})"
        )
        layouts = aggregate(
            group_weights,
            ["pivot"],
            largest="max_by(group, weight)",
            inner=f"ceil(max(weight) / {tile_shingles})",
            outer=f"ceil((sum(weight) - max(weight)) / {tile_shingles})",
        )
        tile_expr = "IF(group = largest, outer + pmod(hash(node), inner), pmod(hash(node), outer)) tile"
        with_layout = members.join(
            self._store(layouts.filter("outer > 0"), "layouts"), "pivot"
        )
        return with_layout.selectExpr(
            *members.columns, tile_expr, "outer", "outer + inner AS tiles"
        )

    def _linkable(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Prune nodes that share too few shingles with other groups. No edges are lost.

        Texts that share only a passage inflate a star without matching. At threshold t, an edge
        requires an overlap of t / (1 + t) times the sum of both set sizes, and the smallest set in
        the star is a lower bound on any neighbor's size.
        """
        texts = members.select("node", "group").distinct().join(candidates, "node")
        schema = "shingle long, node long, group long"
        postings = self._store(
            texts.mapInArrow(self._similarity.shingle_owners, schema), "shingles"
        )
        # Count the shingles exclusive to one group, so common ones (hot keys) stay out of the join.
        is_exclusive = f"min(group) = max(group) AND min(group) <> {MANY_GROUPS}"
        stats = aggregate(
            postings,
            ["shingle"],
            private=is_exclusive,
            node="min(node)",
            uses="count(*)",
        )
        exclusive = self._store(stats.filter("private"), "private-shingles")
        repeated = postings.join(exclusive.filter("uses > 1"), "shingle", "left_semi")
        owners = (
            exclusive.filter("uses = 1").select("node").union(repeated.select("node"))
        )
        counts = self._store(
            aggregate(owners, ["node"], private="count(*)"), "private-counts"
        )
        overlaps = members.join(counts, "node", "left").withColumn(
            "overlap", F.expr("size - coalesce(private, 0)")
        )
        percent = self._similarity.percent
        eligible = overlaps.filter(f"100 * overlap >= {percent} * size")
        min_sizes = self._store(
            aggregate(eligible, ["pivot"], smallest="min(size)"), "smallest"
        )
        meets_threshold = f"{100 + percent} * overlap >= {percent} * (size + smallest)"
        return eligible.join(min_sizes, "pivot").filter(meets_threshold)

    @staticmethod
    def _meetings(
        members: DataFrame, candidates: DataFrame, payload_cols: str
    ) -> DataFrame:
        """Pair each outer tile with every tile in its star, including itself, one row per pair.

        Each side lists its nodes, their groups and the `payload_cols` columns.
        """
        partner_expr = (
            "explode(sequence(0, IF(tile < outer, tiles, outer) - 1)) AS partner"
        )
        replicated = members.join(candidates, "node").selectExpr("*", partner_expr)
        replicated = replicated.selectExpr(
            "*", "least(tile, partner) low", "greatest(tile, partner) high"
        )
        side_expr = f"collect_list(struct(node, group, {payload_cols})) FILTER (WHERE tile = {{}})".format
        tile_pairs = aggregate(
            replicated,
            ["pivot", "low", "high"],
            one=side_expr("low"),
            other=side_expr("high"),
        )
        return tile_pairs.filter("low < high OR size(one) > 1")
