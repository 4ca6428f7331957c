"""Pipelines that run the text operators on a directory of Parquet tables with production settings.

The tables are `documents` (doc_id, text, ...), `pages` (page_id, url, html), `benchmark` (item_id,
text) and `labels` (doc_id, toxic). Tokenizer files are loaded from `tokenizer_dir`, which defaults
to the TOKENIZER_DIR environment variable.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightshelf.llm import warc
from nightshelf.llm.collocations import mine_collocations
from nightshelf.llm.decontamination import measure_contamination
from nightshelf.llm.fingerprints import add_fingerprints
from nightshelf.llm.near_duplicates import near_duplicate_groups
from nightshelf.llm.personal_data import (
    CARD,
    EMAIL,
    IP_ADDRESS,
    PHONE,
    find_personal_data,
)
from nightshelf.llm.pieces import encode_pieces
from nightshelf.llm.runs import find_runs, remove_repeats, strongest_run
from nightshelf.llm.sharding import shard_records
from nightshelf.llm.shingles import SimilarityConfig
from nightshelf.llm.simhash import SimHash, drop_simhash_duplicates, simhash_groups
from nightshelf.llm.tasks import utf8
from nightshelf.llm.token_counts import add_token_counts
from nightshelf.llm.toxicity import THRESHOLD, add_toxicity_scores, train_toxicity_model
from nightshelf.llm.urls import ALLOW, BLOCK, classify_urls
from nightshelf.storage.scratch import materialize, new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
NEAR_SLACK = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a similarity digest for each document."""
    documents = read_table(spark, tables_dir, "documents")
    return add_fingerprints(documents).select("doc_id", "fingerprint")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the ones to keep."""
    documents = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(
        documents, similarity=SimilarityConfig(words=4, percent=80)
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those exceeding `TOKEN_LIMIT`."""
    documents = read_table(spark, tables_dir, "documents")
    return add_token_counts(
        documents, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.length(utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), archive_dir)
    return warc.records_to_pages(warc.read_archives(spark, archive_dir)).drop("payload")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items.

    `n_near` also counts matches with up to `NEAR_SLACK` intervening words.
    """
    tables = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables, near_slack=NEAR_SLACK).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )


def document_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's best SentencePiece ids, n-best alternatives and round-trip check."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and return `doc_id`, `n_pieces` and the flattened encoding struct."""
    encoded_df = encode_pieces(
        documents, get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(encoding.ids)) AS n_pieces", "encoding.*"
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    common_kinds = [recognizer.kind for recognizer in (EMAIL, IP_ADDRESS, CARD, PHONE)]
    return find_personal_data(
        read_table(spark, tables_dir, "documents"), output="found"
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in common_kinds
        ),
        F.sha2(format_spans(filter_spans(*common_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.col("found.score").alias("scores"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule from `URL_RULES`."""
    rules = pa.table({"rule": list(URL_RULES), "verdict": list(URL_RULES.values())})
    classified_df = classify_urls(
        read_table(spark, tables_dir, "pages"), spark.createDataFrame(rules)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and a position (`slot`) in it, balancing shards by byte size.

    `grown_shard` is null because a document's assignment after adding a shard depends on the sizes
    at that time, not on its key.
    """
    sizes_df = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    shard_keys = ["doc_id", "text_crc32"]
    slot_map_dir = new_folder(spark, "slot-map")
    return shard_records(
        materialize(sizes_df, "sizes"), slot_map_dir, SHARDS, shard_keys, F.col("size")
    ).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter is `held_out` from training for evaluation."""
    documents = read_table(spark, tables_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = read_table(spark, tables_dir, "labels")
    model = train_toxicity_model(documents, labels.filter(~is_held_out))
    return add_toxicity_scores(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by cohesion.

    `a` is the phrase count, `l` and `r` count each side of its weakest split, and `n` is total words.
    """
    return mine_collocations(read_table(spark, tables_dir, "documents")).selectExpr(
        *("lang", "rank", "phrase"),
        *("count AS a", "left_count AS l", "right_count AS r", "total_words AS n"),
        "score",
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute word-level repetition statistics for each document."""
    return build_repetition_report(read_table(spark, tables_dir, "documents"))


def documents_without_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse each document's consecutive repeats to one occurrence, preserving formatting."""
    return remove_repeats(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def build_repetition_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and run and collapsed-text digests."""
    runs_df = find_runs(documents).select("doc_id", "repeats.*")
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return runs_df.withColumn("strongest", strongest_run(F.col("runs"))).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking within Hamming distance 2."""
    documents = read_table(spark, tables_dir, "documents")
    return simhash_groups(documents, simhash=SimHash(words=3, distance=2))


def simhash_distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each SimHash cluster."""
    return drop_simhash_duplicates(read_table(spark, tables_dir, "documents"))
