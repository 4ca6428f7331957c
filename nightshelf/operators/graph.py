"""Iterative graph algorithms implemented with joins and aggregations.

Edges have the columns `src` and `dst`. Each iteration is materialized in the shared checkpoint
directory, which truncates lineage and lets a job survive executor loss. Neighbours are aggregated
only with `min` and `sum`, so a high-degree node is reduced to one row per partition before any
shuffle.
"""

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nightshelf.operators.columns import aggregate
from nightshelf.operators.skew import join_skewed_to_aggregate, with_shuffle_join_hint
from nightshelf.storage.scratch import WorkingTable, materialize, get_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `group_id` and `group_size` of each `node` connected to another node.

    The ID is the component's smallest node. Each iteration contracts nodes into nearby leaders,
    chosen by a new pseudo-random order so that no node numbering triggers the worst case. The graph
    shrinks geometrically, so even a long chain takes a logarithmic number of iterations.
    """
    remaining_edges = WorkingTable(_to_undirected_edges(edges), "edges")
    leader_mappings: list[WorkingTable] = []
    while not leader_mappings or remaining_edges.row_count:
        leader_mappings.append(
            _choose_leaders(remaining_edges.rows, seed=len(leader_mappings))
        )
        contracted_edges = WorkingTable(
            _contract_edges(remaining_edges.rows, leader_mappings[-1].rows), "edges"
        )
        remaining_edges.drop()
        remaining_edges = contracted_edges

    # Compose the mappings in reverse order so that the large early tables are joined only once.
    leaders = reduce(
        _compose_leader_mappings,
        (mapping.rows for mapping in reversed(leader_mappings)),
    )
    members = materialize(leaders, "components")
    for table in (remaining_edges, *leader_mappings):
        table.drop()
    components = aggregate(
        members, ["leader"], group_id="min(node)", group_size="count(*)"
    )
    return join_skewed_to_aggregate(members, components, "leader").drop("leader")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.filter("src <> dst").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> WorkingTable:
    """Assign each node a leader, ranking candidates by a seeded hash.

    The leader is the node's lowest-ranked neighbour or that neighbour's lowest-ranked neighbour,
    whichever ranks lower. Looking two hops ahead lets a star graph converge in one iteration.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    rank_sql = f"named_struct('rank', xxhash64({seed}, dst), 'node', dst)"
    min_neighbours = WorkingTable(
        aggregate(symmetric_edges, ["src"], near=f"min({rank_sql})"), "neighbours"
    )
    one_hop = min_neighbours.rows.selectExpr("src AS node", "near", "near.node AS via")
    two_hops = one_hop.join(min_neighbours.rows.toDF("via", "far"), "via")
    assignments = two_hops.selectExpr("node", "least(near, far).node AS leader")
    leaders = WorkingTable(assignments, "leaders")
    min_neighbours.drop()
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges_with_leaders = edges.join(leaders.toDF("src", "src_leader"), "src").join(
        leaders.toDF("dst", "dst_leader"), "dst"
    )
    return _to_undirected_edges(
        edges_with_leaders.selectExpr("src_leader AS src", "dst_leader AS dst")
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("leader", "final"), "leader", "left")
    return joined.selectExpr("node", "coalesce(final, leader) AS leader")


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Return the terminal node (`last`) of each `src`'s chain and the number of `hops` to it.

    Expects one `dst` per `src`. Both results are null if the chain enters a cycle. Pointer jumping
    doubles the distance covered per iteration. Each iteration resolves at least one finite chain
    while any remain, so the loop stops at the first iteration that makes no progress.
    """
    non_terminal_nodes = successors.selectExpr("src AS dst", "true AS goes_on")
    first_hop = successors.join(
        with_shuffle_join_hint(non_terminal_nodes), "dst", "left"
    ).selectExpr("src", "dst", "1L AS hops", "goes_on IS NULL AS ended")
    chains = WorkingTable(first_hop, "chains", count_where="NOT ended")
    previous_unresolved_count = None
    while chains.row_count not in (0, previous_unresolved_count):
        previous_unresolved_count = chains.row_count
        next_segments = chains.rows.toDF("dst", "next_dst", "next_hops", "next_ended")
        extended = chains.rows.filter("NOT ended").join(
            with_shuffle_join_hint(next_segments), "dst"
        )
        extended = extended.selectExpr(
            "src", "next_dst", "hops + next_hops", "next_ended"
        )
        next_chains = WorkingTable(
            chains.rows.filter("ended").union(extended),
            "chains",
            count_where="NOT ended",
        )
        chains.drop()
        chains = next_chains
    return chains.rows.selectExpr(
        "src", "IF(ended, dst, NULL) AS last", "int(IF(ended, hops, NULL)) AS hops"
    )


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from the start nodes and its `depth`, with no depth limit.

    Across a node's shortest paths, `origin` is the smallest start node and `parent` the smallest
    predecessor. Pass materialized, deduplicated edges, as they are read several times.

    A shortest path never backtracks, so an edge whose source has only one other incoming edge must
    follow that edge. Chains of such edges, including bidirectional ones, are collapsed by pointer
    jumping. Only junctions, the nodes where chains begin, are searched iteratively.
    """
    start_nodes = materialize(start_nodes.select("node").distinct(), "starts")
    filtered_edges = edges.filter("src <> dst").join(
        with_shuffle_join_hint(start_nodes.toDF("dst")), "dst", "left_anti"
    )
    search_edges = materialize(filtered_edges, "edges")
    in_degrees = aggregate(
        search_edges, ["dst"], low="min(src)", high="max(src)", count="count(*)"
    )
    low_in_degree_nodes = in_degrees.filter("count <= 2").withColumnRenamed(
        "dst", "src"
    )
    predecessor_sql = """CASE WHEN low = high THEN nullif(low, dst)
                        WHEN low = dst THEN high WHEN high = dst THEN low END AS came_from"""
    joined = join_skewed_to_aggregate(
        with_shuffle_join_hint(search_edges), low_in_degree_nodes, "src", "left"
    )
    edge_predecessors = joined.selectExpr("src", "dst", predecessor_sql)
    chain_edges = edge_predecessors.filter("came_from IS NOT NULL")
    chains = resolve_chains(
        chain_edges.selectExpr("array(src, dst) AS src", "array(came_from, src) AS dst")
    )
    single_hop = edge_predecessors.filter("came_from IS NULL").selectExpr(
        "src node", "1 hops", "src", "dst"
    )
    multi_hop = chains.filter("hops > 0").selectExpr(
        "last[0]", "hops + 1", "src[0]", "src[1]"
    )
    segments = materialize(single_hop.union(multi_hop), "routes")

    junctions = segments.filter("hops = 1").selectExpr("node AS dst").distinct()
    junction_paths = _shortest_paths(
        start_nodes,
        materialize(segments.join(with_shuffle_join_hint(junctions), "dst"), "routes"),
    )
    extended_paths = segments.join(
        with_shuffle_join_hint(junction_paths), "node"
    ).selectExpr("dst", "origin", "src", "depth + hops")
    return aggregate(
        junction_paths.union(extended_paths),
        ["node"],
        origin="min(struct(depth, origin)).origin",
        parent="min(struct(depth, parent)).parent",
        depth="min(depth)",
    )


def _shortest_paths(start_nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute shortest paths from the start nodes over weighted path segments.

    A segment runs from `node` to `dst` in `hops` edges, the last of which starts at `src`. Each
    iteration extends only the paths that improved in the previous one.
    """
    roots = start_nodes.selectExpr(
        "node", "node origin", "IF(false, node, NULL) parent", "0 depth"
    )
    best_paths = WorkingTable(
        roots.selectExpr("*", "true AS improved"), "paths", count_where="improved"
    )
    while best_paths.row_count:
        extended = segments.join(
            with_shuffle_join_hint(best_paths.rows.filter("improved")), "node"
        )
        candidates = extended.selectExpr("dst", "origin", "src", "depth + hops", "true")
        shortest = aggregate(
            best_paths.rows.withColumn("improved", F.lit(False)).union(candidates),
            ["node"],
            path="min(struct(depth, origin, improved))",
            parent="min(struct(depth, parent)).parent",
        )
        paths = shortest.select(
            "node", "path.origin", "parent", "path.depth", "path.improved"
        )
        best_paths, previous_paths = (
            WorkingTable(paths, "paths", count_where="improved"),
            best_paths,
        )
        previous_paths.drop()
    return best_paths.rows.drop("improved")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_block: int = 100_000,
) -> DataFrame:
    """Return each `node` with `links_in`, `links_out` and PageRank `score`, given distinct edges.

    A score is the sum of incoming contributions plus a base score (`floor`) shared by all nodes.
    Scores sum to 1, so the base score is derived from the total contributions and isolated nodes
    need no work per iteration. Edges are partitioned once, and each iteration shuffles only one
    sum per node.
    """
    get_checkpoint_dir(nodes.sparkSession)
    edge_table = WorkingTable(edges, "edges")
    degrees = WorkingTable(
        _index_nodes_with_degrees(nodes, edge_table.rows, edges_per_block), "degrees"
    )
    partitioned_edges = _partition_edges(edge_table.rows, degrees.rows).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    node_count = max(degrees.row_count, 1)
    floor = 1 / node_count
    contributions = degrees.rows.selectExpr("id", "blocks", "0D AS inflow").limit(0)
    try:
        for _ in range(iterations):
            observation = Observation()
            contributions = (
                _propagate_scores(partitioned_edges, contributions, floor, damping)
                .observe(observation, F.expr("coalesce(sum(inflow), 0) AS inflow"))
                .checkpoint()
            )
            floor = (1 - observation.get["inflow"]) / node_count
    finally:
        partitioned_edges.unpersist()
    edge_table.drop()
    return degrees.rows.join(contributions, "id", "left").selectExpr(
        "node", "links_in", "links_out", f"{floor!r}D + coalesce(inflow, 0) AS score"
    )


def _index_nodes_with_degrees(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int
) -> DataFrame:
    """Return each node's degrees, a numeric `id` and the number of `blocks` of outgoing edges."""
    endpoints = edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0)")
    degrees = aggregate(
        nodes.selectExpr("node", "0 AS arrives", "0 AS leaves").union(endpoints),
        ["node"],
        links_in="sum(arrives)",
        links_out="sum(leaves)",
        blocks=f"int(ceil(sum(leaves) / {edges_per_block}))",
    )
    return degrees.selectExpr("*", "monotonically_increasing_id() AS id")


def _partition_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Map edges to numeric node IDs and partition by source, salted by block to avoid skew."""
    source_nodes = degrees.selectExpr(
        "node AS src", "id AS sender", "links_out", "blocks AS spread"
    )
    return (
        edges.join(degrees.selectExpr("node AS dst", "id", "blocks"), "dst")
        .join(source_nodes, "src")
        .selectExpr(
            "sender", "pmod(hash(id), spread) AS block", "links_out", "id", "blocks"
        )
        .repartition("sender", "block")
        .sortWithinPartitions("sender", "block")
    )


def _propagate_scores(
    partitioned_edges: DataFrame, contributions: DataFrame, floor: float, damping: float
) -> DataFrame:
    block_contributions = contributions.filter("blocks > 0").selectExpr(
        "id AS sender", "explode(sequence(0, blocks - 1)) AS block", "inflow"
    )
    contribution_sql = f"{damping!r}D * ({floor!r}D + coalesce(inflow, 0)) / links_out"
    joined = partitioned_edges.join(block_contributions, ["sender", "block"], "left")
    return aggregate(joined, ["id", "blocks"], inflow=f"sum({contribution_sql})")
