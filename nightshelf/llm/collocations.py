"""Mine the top bigram and trigram collocations per language with best-first branch and bound.

Splitting a phrase with count a into parts with counts l and r scores a * a / (l * r), and the
phrase's score is the minimum over its splits. A suffix occurs at least as often as the full phrase,
so a prefix's count divided by its first word's count bounds the score of any phrase it starts.

1. Unigrams have the highest upper bound, so all frequent words are extended to bigrams at once.
2. The bigrams form the frontier. Each corpus scan extends those with the highest bounds by one word
   on either side, which yields their trigrams and shows whether a trigram subsumes them.
3. A language's k-th best score is its pruning threshold. Bigrams with a lower bound are pruned, and
   the search ends when the frontier is empty. A bigram whose bound equals the threshold is kept
   because it may win a tie-break.

Only counts are shuffled, after map-side aggregation. Trigrams outside the frontier are not counted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.phrase_counts import count_extensions, count_words
from nightshelf.llm.tasks import utf8
from nightshelf.operators.columns import aggregate
from nightshelf.operators.skew import join_skewed_to_aggregate
from nightshelf.storage.scratch import WorkingTable, materialize

FULL_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# Growth factor for the number of bigrams extended per pass. Keeps the pass count low at any scale.
_WIDENING = 8
_SCORED = ("lang", "phrase", "count", "left_count", "right_count", "score")
_ORDER = "score DESC, count DESC, phrase"


@dataclass(frozen=True)
class SelectionCriteria:
    """Criteria selecting the `top` phrases per language that occur at least `min_count` times.

    A bigram is subsumed, and so excluded, if a trigram containing it meets `min_count` and has at
    least `absorbing_percent` percent of the bigram's count.
    """

    top: int = 2_000
    min_count: int = 10
    absorbing_percent: int = 50

    def __post_init__(self) -> None:
        if self.top < 1:
            raise ValueError("top must be at least 1")


def mine_collocations(
    rows: DataFrame,
    text: str = "text",
    language: str = "lang",
    selection: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Return the top collocations per `lang`, with their `rank`, `phrase`, `count` and `score`.

    `left_count` and `right_count` are the counts of the two parts of the lowest-scoring split, and
    `total_words` is the language's word count. Scores are integer millionths, rounded down using
    exact arithmetic. If splits tie, the first is used. Rank ties are broken by higher count, then
    by the phrase's bytes.

    A-Z are lowercased, occurrences may overlap, and no phrase spans punctuation or a line break.
    A null language becomes 'und'. Null and empty texts contribute nothing, long texts are not
    truncated, and duplicate rows are each counted. Other columns are ignored, and empty input
    produces empty output.
    """
    lang = F.coalesce(F.col(quoted(language)).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    corpus = rows.select(lang.cast("binary").alias("lang"), utf8(text).alias("text"))
    return (
        _CollocationSearch(corpus, selection)
        .ranking()
        .selectExpr(
            "string(lang) AS lang",
            "bigint(rank) AS rank",
            "string(phrase) AS phrase",
            *_SCORED[2:],
            "total_words",
        )
    )


class _CollocationSearch:
    """Branch-and-bound search over trigrams, starting from unigram and frequent bigram counts."""

    def __init__(self, corpus: DataFrame, selection: SelectionCriteria) -> None:
        self._corpus = corpus
        self._selection = selection
        self._frequent = f"count >= {selection.min_count}"
        word_counts = WorkingTable(count_words(corpus), "words")
        totals = aggregate(word_counts.rows, ["lang"], total_words="sum(count)")
        self._totals = materialize(totals, "word-totals")
        self._words = WorkingTable(
            word_counts.rows.filter(self._frequent), "frequent-words"
        )
        word_counts.drop()
        self._pairs = self._grow(self._words, 1, at_both_ends=True)

    def ranking(self) -> DataFrame:
        frontier = WorkingTable(self._scored_pairs(), "frontier")
        best = frontier.rows.selectExpr(*_SCORED, "0 AS rank").limit(0)
        batch_size = self._selection.top
        while frontier.row_count:
            batch_size *= _WIDENING
            queued = _with_cutoff(frontier.rows, "priority", batch_size)
            seeds = WorkingTable(queued.filter("priority >= cutoff"), "stems")
            trigrams = self._grow(seeds, 2, at_both_ends=False)
            candidates = self._unabsorbed(seeds.rows, trigrams.rows).union(
                self._scored_triples(seeds.rows, trigrams.rows)
            )
            best = self._leaders(best.select(*_SCORED).union(candidates))

            thresholds = best.filter(f"rank = {self._selection.top}").selectExpr(
                "lang", "score AS bar"
            )
            remaining = queued.join(thresholds, "lang", "left").filter(
                "priority < cutoff AND bound >= coalesce(bar, 0)"
            )
            stale_tables = (frontier, seeds, trigrams)
            frontier = WorkingTable(remaining.drop("cutoff", "bar"), "frontier")
            for table in stale_tables:
                table.drop()
        for table in (self._words, self._pairs):
            table.drop()
        return best.join(self._totals, "lang")

    def _grow(
        self, seeds: WorkingTable, ngram_size: int, at_both_ends: bool
    ) -> WorkingTable:
        counts = count_extensions(self._corpus, seeds, ngram_size, at_both_ends)
        return WorkingTable(counts.filter(self._frequent), "phrases")

    def _scored_pairs(self) -> DataFrame:
        bigrams = _with_count(
            self._pairs.rows, _slice_phrase(1), self._words.rows, "left_count"
        )
        return _with_count(
            bigrams, _slice_phrase(-1), self._words.rows, "right_count"
        ).selectExpr(
            "*",
            f"{collocation_score('count', 'left_count', 'right_count')} AS score",
            f"{collocation_score('count', 'left_count', 'count')} AS bound",
            f"{_quantize_score('bound')} AS priority",
        )

    def _scored_triples(self, seeds: DataFrame, trigrams: DataFrame) -> DataFrame:
        """Score trigrams that start with a seed. The rest are scored in another pass or pruned."""
        for part_expr, counts, name in (
            (_slice_phrase(2), seeds, "head"),
            (_slice_phrase(-2), self._pairs.rows, "tail"),
            (_slice_phrase(1), self._words.rows, "first"),
            (_slice_phrase(-1), self._words.rows, "last"),
        ):
            trigrams = _with_count(trigrams, part_expr, counts, name)
        splits = (
            f"struct({collocation_score('count', left, right)} AS score, {position} AS place,"
            f" {left} AS left_count, {right} AS right_count)"
            for position, (left, right) in enumerate(
                (("first", "tail"), ("head", "last"))
            )
        )
        with_min_split = trigrams.selectExpr("*", f"least({', '.join(splits)}) AS cut")
        return with_min_split.select("*", "cut.*").select(*_SCORED)

    def _unabsorbed(self, seeds: DataFrame, trigrams: DataFrame) -> DataFrame:
        bigram = f"explode(array({_slice_phrase(2)}, {_slice_phrase(-2)})) AS phrase"
        max_counts = aggregate(
            trigrams.selectExpr("lang", "count", bigram),
            ["lang", "phrase"],
            longer="max(count)",
        )
        condition = f"longer IS NULL OR 100 * longer < {self._selection.absorbing_percent} * count"
        return (
            seeds.join(max_counts, ["lang", "phrase"], "left")
            .filter(condition)
            .select(*_SCORED)
        )

    def _leaders(self, scored: DataFrame) -> DataFrame:
        """Rank the top-k phrases per language, sorting only those in or tied with the top k.

        There can be many ties, so phrases are first ranked within hash buckets.
        """
        scored_table = WorkingTable(scored, "scored-phrases")
        scored = scored_table.rows
        top_k = self._selection.top
        for metric in (_quantize_score("score"), "struct(score, count)"):
            scored = (
                _with_cutoff(scored, metric, top_k)
                .filter(f"{metric} >= cutoff")
                .drop("cutoff")
            )
        num_buckets = scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
        for partition_by in (f"lang, pmod(xxhash64(phrase), {num_buckets})", "lang"):
            rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {_ORDER}) AS rank"
            scored = scored.selectExpr(*_SCORED, rank).filter(f"rank <= {top_k}")
        ranking = materialize(scored, "ranking")
        scored_table.drop()
        return ranking


def collocation_score(count: str, left_count: str, right_count: str) -> str:
    """Return SQL for the score of a split, exact for counts below 10 ** 16."""
    joint, left = (f"CAST({value} AS DECIMAL(38, 0))" for value in (count, left_count))
    return f"({joint} * {count} * {FULL_SCORE}) DIV ({left} * {right_count})"


def _quantize_score(score: str) -> str:
    """Return SQL that quantizes scores into fewer than 1,400 log-scale bins about 1% wide."""
    return f"floor(100 * log1p({score}))"


def _slice_phrase(count: int) -> str:
    """Return SQL for the first `count` words of `phrase`, or the last if `count` is negative."""
    return f"binary(substring_index(string(phrase), ' ', {count}))"


def _with_count(
    phrases: DataFrame, part_expr: str, counts: DataFrame, name: str
) -> DataFrame:
    lookup = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
    return (
        phrases.selectExpr("*", f"{part_expr} AS part")
        .join(lookup, ["lang", "part"])
        .drop("part")
    )


def _with_cutoff(phrases: DataFrame, metric: str, top_k: int) -> DataFrame:
    """Add `cutoff`, the lowest `metric` in each language's `top_k`, computed from a histogram."""
    metrics = phrases.selectExpr("lang", f"{metric} AS merit")
    histogram = aggregate(metrics, ["lang", "merit"], phrases="count(*)")
    num_higher = (
        "sum(phrases) OVER (PARTITION BY lang ORDER BY merit DESC) - phrases AS better"
    )
    top_bins = histogram.selectExpr("*", num_higher).filter(f"better < {top_k}")
    return join_skewed_to_aggregate(
        phrases, aggregate(top_bins, ["lang"], cutoff="min(merit)"), "lang"
    )
