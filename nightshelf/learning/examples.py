"""Build labelled examples from products, holding out 20% as a test set."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from nightshelf.functions.sql import literal, quoted
from nightshelf.functions.text import blank_to_null
from nightshelf.model.schemas import KEY
from nightshelf.storage.scratch import WorkingTable

IS_TRAIN = "split = 'train'"

# The split hashes only the product code, so a product never moves from test to train between runs.
_SPLIT = f"""CASE WHEN label IS NULL THEN 'unlabelled'
                  WHEN crc32(binary({KEY})) % 5 = 0 THEN 'test' ELSE 'train' END AS split"""


def store_examples(labelled: DataFrame, *features: str) -> WorkingTable:
    """Store each product's code, `label`, `split` and features; `row_count` counts train rows."""
    examples = labelled.selectExpr(KEY, "label", _SPLIT, *features)
    return WorkingTable(examples, "examples", count_where=IS_TRAIN)


def join_predictions(examples: DataFrame, *prediction_exprs: str) -> DataFrame:
    """Select each example's code, label and split, followed by the prediction expressions."""
    return examples.selectExpr(KEY, "label", "split", *prediction_exprs)


def distinct_words(columns: Iterable[str]) -> str:
    """Return SQL that tokenizes the concatenated `columns` into distinct lowercase words."""
    text = (
        f"lower(concat_ws(' ', {', '.join(blank_to_null(quoted(c)) for c in columns)}))"
    )
    return f"array_except(split({text}, {literal(r'\P{L}+')}), array(''))"
