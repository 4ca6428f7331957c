"""Preprocessing pipeline that converts raw documents into token IDs for training.

Each stage consumes the full output of the previous one, and all but the last preserve the
`documents` columns. Each stage's output is checkpointed to Parquet, so losing an executor never
recomputes more than one stage. PII is masked after decontamination, because masking part of a
benchmark passage would prevent it from matching.
"""

from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightshelf import __version__
from nightshelf.llm.decontamination import drop_contaminated
from nightshelf.llm.near_duplicates import drop_near_duplicates
from nightshelf.llm.personal_data import mask_personal_data
from nightshelf.llm.plans import (
    PIECE_MODEL,
    encode_documents,
    read_table,
    get_tokenizer_path,
)
from nightshelf.llm.tasks import release_memory
from nightshelf.llm.toxicity import drop_toxic, train_toxicity_model
from nightshelf.storage.published import is_published, locate, publishing
from nightshelf.storage.scratch import new_folder, working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in `sf_dir` and drop toxic documents.

    Null text is scored as an empty string, and long text is not truncated. Scores depend only on
    the text, so duplicates are all kept or all dropped. A score equal to the threshold is toxic.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = train_toxicity_model(*training_dfs)
    release_memory()
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles).

    Documents with no words are always kept. Other exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null or empty documents are kept, and null or empty benchmark items match nothing. Duplicates
    are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII spans with their entity type and recompute `n_chars` if the column exists.

    Null text and duplicate rows are preserved. Overlapping spans take the first span's type.
    """
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece IDs. Null or empty text yields no tokens."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_private_spans),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, which must also contain `labels` and `benchmark`.

    Each stage's output is published atomically under `work_dir`, which defaults to a new directory
    under `spark.checkpoint.dir`. Output paths include the stage name and a cumulative input hash,
    so a rerun reuses an output only if its inputs and all upstream inputs are unchanged.
    """
    work_dir = work_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_hash = sha256(__version__.encode())
    for name, stage in STAGES:
        input_hash.update(name.encode() + _stage_input_signature(name, spark, sf_dir))
        if not is_published(
            spark, stage_dir := f"{work_dir}/{name}-{input_hash.hexdigest()[:16]}"
        ):
            with working_tables(), publishing(spark, stage_dir) as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(temp_dir)
        docs = spark.read.parquet(*locate(spark, stage_dir))
    return docs


def _stage_input_signature(stage: str, spark: SparkSession, sf_dir: str) -> bytes:
    """Fingerprint a stage's own inputs: model bytes, or a hash of file paths, sizes and mtimes."""
    if stage == "sentencepiece":
        return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    tables = {
        "toxicity": ["documents", "labels"],
        "decontamination": ["benchmark"],
    }.get(stage, [])
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load([f"{sf_dir}/{table}.parquet" for table in tables])
    (checksum,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return str(checksum).encode()
