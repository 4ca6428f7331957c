"""Estimate a product's shipping weight from its dimensions, cost and name."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import array_of
from nightshelf.learning.examples import (
    IS_TRAIN,
    distinct_words,
    store_examples,
    join_predictions,
)
from nightshelf.operators.columns import aggregate

# Weight is volume times density, so it is linear in log space. The logarithm of a null, zero or
# negative amount is null. Entries are ordered from most to least predictive.
MAGNITUDES = {
    "box": "ln(ship_length) + ln(ship_width) + ln(ship_height)",
    "body": "ln(item_length) + ln(item_width) + ln(item_height)",
    "cost": "ln(standard_unit_cost)",
}

# Text columns that describe the product type, from which the model learns density.
PRODUCT_TYPE_COLUMNS = ("header_text", "keywords", "price_list_description")

_WORD_BUCKETS = 512


def estimate_ship_weights(products: DataFrame) -> DataFrame:
    """Return each product's known weight as `label` and its `predicted` weight in pounds.

    Fits a ridge regression on log weight, solved in a single pass over the training rows.
    """
    examples = store_examples(
        products.selectExpr("*", "IF(ship_weight > 0, ship_weight, NULL) AS label"),
        "ln(label) AS log_weight",
        f"{distinct_words(PRODUCT_TYPE_COLUMNS)} AS words",
        *(f"{expr} AS {name}" for name, expr in MAGNITUDES.items()),
    )
    if not examples.row_count:
        return join_predictions(examples.rows, "double(NULL) AS predicted")

    features = _with_features(examples.rows)
    stages = [
        HashingTF(
            inputCol="terms", outputCol="kinds", numFeatures=_WORD_BUCKETS, binary=True
        ),
        VectorAssembler(inputCols=["amounts", "kinds"], outputCol="features"),
        LinearRegression(labelCol="log_weight", solver="normal", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(features.filter(IS_TRAIN))
    return join_predictions(model.transform(features), "exp(prediction) AS predicted")


def _with_features(examples: DataFrame) -> DataFrame:
    """Add feature columns that give each `basis` magnitude its own slope and intercept.

    A word predicts density when the dimensions are known and total weight when they are not, so
    the two cases are encoded as separate terms.
    """
    amounts = array_of(
        f"IF(basis = '{name}', {value}, 0D)"
        for name in MAGNITUDES
        for value in ("1D", name)
    )
    terms = "IF(basis IN ('box', 'body'), words, transform(words, word -> 'unsized ' || word))"
    with_basis = examples.selectExpr(
        "*", f"{_first_plausible_magnitude(examples.filter(IS_TRAIN))} AS basis"
    )
    return with_basis.withColumns(
        {"amounts": array_to_vector(F.expr(amounts)), "terms": F.expr(terms)}
    )


def _first_plausible_magnitude(train: DataFrame) -> str:
    """Return SQL naming the first magnitude that is not an IQR outlier.

    This screens out values in the wrong unit, such as dimensions entered in millimetres.
    """
    quartile_exprs = {
        name: f"percentile_approx({name}, array(0.25, 0.75))" for name in MAGNITUDES
    }
    cases = []
    for name, quartiles in (
        aggregate(train, [], **quartile_exprs).first().asDict().items()
    ):
        q1, q3 = quartiles or (0, 0)
        margin = 2 * (q3 - q1)
        cases.append(
            f"WHEN {name} BETWEEN {q1 - margin}D AND {q3 + margin}D THEN '{name}'"
        )
    return f"CASE {' '.join(cases)} END"
