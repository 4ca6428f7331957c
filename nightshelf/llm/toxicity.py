"""Toxicity scoring with a subword classifier trained on a size-limited labelled sample."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import unused_name
from nightshelf.llm.subwords import SubwordModel, TrainingConfig, fit
from nightshelf.llm.tasks import apply_text_udf, utf8
from nightshelf.operators.columns import aggregate
from nightshelf.storage.scratch import WorkingTable

THRESHOLD = 0.3
# Training uses about ten bytes of memory per byte of sampled text.
EXAMPLES_PER_CLASS = 2_500
BYTES_PER_CLASS = 8 << 20

_CLASSES = (0, 1)


def train_toxicity_model(
    rows: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict `label` (0 or 1) from text alone, joining labels on `key`.

    Each class is sampled by key hash, up to `examples_per_class` untruncated texts and
    `bytes_per_class` bytes, and weighted by its size among all labelled rows. Null keys and other
    label values are ignored. Keys are deduplicated and count as toxic if any of their labels is.
    With no training examples, the model rejects nothing.
    """
    texts_df = rows.select(F.col(quoted(key)).alias("key"), utf8(text).alias("text"))
    labels_df = labels.select(
        F.col(quoted(key)), F.col(quoted(label)).cast("int")
    ).toDF("key", "label")
    valid_labels = aggregate(
        labels_df.filter(F.col("label").isin(*_CLASSES)), ["key"], label="max(label)"
    )
    valid_labels = WorkingTable(
        valid_labels.join(texts_df.select("key").distinct(), "key"), "labels"
    )
    label_counts = dict(valid_labels.rows.groupBy("label").count().collect()) or {0: 1}

    hash_order = [F.xxhash64("key"), "key"]
    class_dfs = (
        valid_labels.rows.filter(F.col("label") == value) for value in _CLASSES
    )
    class_samples = (
        df.orderBy(hash_order).limit(examples_per_class) for df in class_dfs
    )
    sampled_df = reduce(DataFrame.union, class_samples)
    sampled_df = aggregate(
        texts_df.join(F.broadcast(sampled_df), "key"),
        ["key", "label"],
        text="min(text)",
    )
    sample = WorkingTable(
        sampled_df.withColumn("number", F.monotonically_increasing_id()), "sample"
    )
    candidates = (
        sample.rows.orderBy(hash_order)
        .select("number", "label", F.length("text"))
        .collect()
    )
    selected_ids = pa.table(
        {
            "number": pa.array(
                _select_within_byte_budget(candidates, bytes_per_class), pa.int64()
            )
        }
    )
    train_df = sample.rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(selected_ids)), "number"
    )
    examples = train_df.toArrow().sort_by("key")
    valid_labels.drop()
    sample.drop()
    class_sizes = np.array([label_counts.get(value, 0) for value in _CLASSES])
    return fit(
        examples["text"].to_pylist(),
        examples["label"].to_numpy(),
        class_sizes,
        training,
    )


def _select_within_byte_budget(
    examples: list[tuple[int, int, int]], bytes_per_class: int
) -> list[int]:
    """Greedily select example IDs, in input order, within each class's byte budget."""
    remaining_bytes = dict.fromkeys(_CLASSES, bytes_per_class)
    selected_ids = []
    for example_id, label, size in examples:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(example_id)
    return selected_ids


def add_toxicity_scores(
    rows: DataFrame, model: SubwordModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a column with the probability that each full text is toxic, without a shuffle.

    Model size depends only on `TrainingConfig`. Null or empty texts are scored from the model's
    bias. All rows are preserved, including duplicates; an existing `output` column is overwritten.
    """
    model_bc = rows.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(model_bc.value.predict(texts)[1])

    return rows.withColumn(
        output, apply_text_udf(rows.sparkSession, score_batch, "double", text)
    )


def drop_toxic(
    rows: DataFrame,
    model: SubwordModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, preserving all columns."""
    score_col = unused_name("score")
    return (
        add_toxicity_scores(rows, model, text, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
