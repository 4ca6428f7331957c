"""Helpers for building small DataFrames of synthetic text."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Names that operators use for temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "digest",
    "size",
    "node",
    "body",
    "parts",
    "word",
    "first",
    "a.b",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that rarely repeat within or across seeds."""
    rng = Random(seed)
    return ["".join(rng.choices("abcdefghilmnoprstué", k=6)) for _ in range(num_words)]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and extra columns operators must ignore and preserve."""
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, and duplicate rows and keys."""
    long_text = " ".join(generate_words(0, 2_000) * 100)
    texts = [None, "", " \n", "x", "Grüße, 世界 😀", long_text]
    duplicates = [(7, "twice"), (7, "twice"), (7, "other")]
    return [*enumerate(texts), (None, "no key"), (None, None), *duplicates]
