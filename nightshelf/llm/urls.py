"""URL allowlists and blocklists, matched with a trie over reversed host labels and path segments.

A rule such as `example.org/en/1` matches that host and all its subdomains if the URL's path starts
with `/en/1`. The longest matching rule takes precedence. Ties go to the rule with the longer host,
and a rule that is both allowed and blocked is blocked.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import unused_name
from nightshelf.llm.tasks import ship_library
from nightshelf.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# The trie for a rule list of this size takes about 200 MB in each Python worker.
MAX_BROADCAST_BYTES = 8 << 20

# Decisions are ordered by precedence; `block` sorts after `allow`.
Decision = tuple[int, int, str, str]
_DECISION = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_DECISION_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"


class RuleTrie:
    """A trie of rules keyed by host labels from right to left, then by path segments.

    Nodes are integer IDs. Full segments keep their trailing slash to distinguish them from labels.
    The text after a rule's last slash is its tail, which is prefix-matched against a segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str, Decision]]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._tails: dict[tuple[int, str], Decision] = {}
        self._longest_tail: dict[int, int] = {}
        for host, path, decision in rules:
            *segments, tail = path.split("/")
            node = 0
            for edge in (
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._tails[node, tail] = max(
                tuple(decision), self._tails.get((node, tail), ())
            )
            self._longest_tail[node] = max(len(tail), self._longest_tail.get(node, 0))

    def decide(self, host: str, path: str) -> Decision | None:
        """Return the decision of the highest-precedence matching rule, or None if none matches."""
        return max(self._fitting(host, path.split("/")), default=None)

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Decision]:
        domain_node = 0
        for label in reversed(host.split(".")):
            node = domain_node = self._children.get((domain_node, label))
            if domain_node is None:
                return
            for segment in segments:
                for size in range(
                    min(len(segment), self._longest_tail.get(node, -1)) + 1
                ):
                    if decision := self._tails.get((node, segment[:size])):
                        yield decision
                node = self._children.get((node, f"{segment}/"))
                if node is None:
                    break


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL has no `://`.

    The host extends to the first `/`, `?` or `#`, so it includes any port or username.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    rows: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns for each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has the columns `rule` and `verdict`; rules with a null are ignored, and duplicates have
    no effect. Unmatched URLs, including null or empty ones, get a null rule and the `default`
    verdict. All rows are preserved, including duplicates; existing output columns are overwritten.

    The trie is broadcast to avoid a shuffle. Rule lists larger than `max_broadcast_bytes` fall back
    to a join, with the same result.
    """
    entries = _entries(rules)
    rule_bytes, invalid_verdict = entries.select(
        F.sum(F.octet_length("decision.rule")),
        F.max(
            F.when(
                ~F.col("decision.verdict").isin(ALLOW, BLOCK), F.col("decision.verdict")
            )
        ),
    ).first()
    if invalid_verdict is not None or default not in (ALLOW, BLOCK):
        raise ValueError(
            f"a verdict is {ALLOW!r} or {BLOCK!r}, not {invalid_verdict or default!r}"
        )
    host, path = host_and_path(F.col(quoted(url)))
    match_rules = (
        _match_rules_by_trie
        if (rule_bytes or 0) <= max_broadcast_bytes
        else _match_rules_by_join
    )
    decision_col = unused_name("decision")
    classified_df = match_rules(
        rows.withColumns({"host": host, "path": path}), entries, decision_col
    )
    verdict = F.coalesce(F.col(decision_col)["verdict"], F.lit(default))
    return classified_df.withColumns(
        {"rule": F.col(decision_col)["rule"], "verdict": verdict}
    ).drop(decision_col)


def _entries(rules: DataFrame) -> DataFrame:
    host, path = host_and_path(F.concat(F.lit("://"), "rule"))
    decision = F.struct(
        F.length(F.concat(host, path)), F.length(host), "verdict", "rule"
    )
    valid_rules = rules.dropna(subset=["rule", "verdict"]).filter(host != "")
    entries = valid_rules.select(host, path, decision.cast(_DECISION_TYPE))
    return entries.toDF("domain", "prefix", "decision")


def _match_rules_by_trie(rows: DataFrame, entries: DataFrame, output: str) -> DataFrame:
    ship_library(rows.sparkSession)
    trie_bc = rows.sparkSession.sparkContext.broadcast(RuleTrie(entries.collect()))

    @F.arrow_udf(_DECISION_TYPE)
    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(trie_bc.value.decide, hosts.to_pylist(), paths.to_pylist()), _DECISION
        )

    return rows.withColumn(output, match_batch("host", "path"))


def _match_rules_by_join(rows: DataFrame, entries: DataFrame, output: str) -> DataFrame:
    """Join URLs to rules on domain suffix and path prefix, trying each domain's prefix lengths."""
    prefix_lengths = entries.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    suffixes_expr = "transform(split(host, '[.]'), (label, i) -> substring_index(host, '.', -i - 1))"
    decisions = (
        rows.select("host", "path")
        .distinct()
        .selectExpr("*", f"explode({suffixes_expr}) AS domain")
        .join(materialize(prefix_lengths, "rule-lengths"), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(entries, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max("decision").alias(output))
    )
    classified_df = rows.join(
        materialize(decisions, "url-decisions"), ["host", "path"], "left"
    )
    return classified_df.select(*map(quoted, rows.columns), output)
