"""Suggest a top-level shopping category from a product's text, using naive Bayes over words.

The model is a table with one row per observed (word, category) pair. Categories are free text, so
their cardinality is unbounded; neither categories nor words are hashed or collected to the driver.
"""

from pyspark.sql import DataFrame

from nightshelf.functions.product import category_root
from nightshelf.functions.text import blank_to_null
from nightshelf.learning.examples import (
    IS_TRAIN,
    distinct_words,
    store_examples,
    join_predictions,
)
from nightshelf.learning.word_scores import SCORES_SCHEMA, make_block_scorer
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import aggregate
from nightshelf.operators.skew import join_skewed_to_aggregate, with_shuffle_join_hint
from nightshelf.storage.scratch import materialize

# Text columns that describe a product. Shopping feed columns are excluded to avoid label leakage.
NAMING_COLUMNS = (
    "title70",
    "title100",
    "title150",
    "header_text",
    "keywords",
    "price_list_description",
)

# Number of top candidate categories per word. For the rest, only the word's maximum gain is used.
LEADING_CATEGORIES = 6
# A category that is provably this many times less likely than another is pruned before scoring.
NEGLIGIBLE_ODDS = 100
# Approximate block size. The products in a block share one copy of their word gains.
PRODUCTS_PER_BLOCK = 20_000


def suggest_categories(products: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return each product's known top-level category as `label`, plus `predicted` and `confidence`.

    Per-category word frequencies are interpolated with the catalog-wide frequencies, which have
    weight `smoothing`. The prediction is the most likely of all categories, and its confidence is
    its probability normalized over the categories that `_scores` does not prune.
    """
    label = f"{blank_to_null(category_root('google_product_category'))} AS label"
    examples = store_examples(
        products.selectExpr("*", label), f"{distinct_words(NAMING_COLUMNS)} AS words"
    )
    train = examples.rows.filter(IS_TRAIN).withColumnRenamed("label", "category")
    categories = materialize(
        aggregate(train, ["category"], products="count(*)", length="sum(size(words))"),
        "categories",
    )
    # Every product gets the empty string as a bias token, whose gain is the category's log prior.
    priors = categories.selectExpr("'' AS word", "category", "ln(products) AS gain")
    gains = materialize(
        _compute_word_gains(train, categories, smoothing).union(priors), "gains"
    )
    scored = _scores(
        examples.rows.selectExpr(KEY, "array_append(words, '') AS words"), gains
    )
    predictions = aggregate(
        scored, [KEY, "predicted"], confidence="1 / sum(exp(-behind))"
    )
    with_predictions = examples.rows.join(
        with_shuffle_join_hint(predictions), KEY, "left"
    )
    return join_predictions(with_predictions, "predicted", "confidence")


def _scores(products: DataFrame, gains: DataFrame) -> DataFrame:
    """Return each product's `predicted` category and each candidate's log-score gap as `behind`.

    A common word occurs in nearly all categories, so joining on words would shuffle a row for every
    (product, category) pair. Instead, products are hash-partitioned into blocks, and each block
    receives the gains for its words once. A product's scores can then be summed within one task.
    """
    num_blocks = products.count() // PRODUCTS_PER_BLOCK + 1
    block_products = products.selectExpr(
        f"pmod(xxhash64({KEY}), {num_blocks}) AS block",
        f"binary({KEY}) AS code",
        "words",
    )
    block_words = block_products.selectExpr(
        "block", "explode(words) AS word"
    ).distinct()
    model = gains.selectExpr("word", "binary(category) AS category", "gain")
    scorer_input = block_products.unionByName(
        model.join(with_shuffle_join_hint(block_words), "word"),
        allowMissingColumns=True,
    )
    # Blocks are small but compute-heavy, so an explicit count stops Spark coalescing partitions.
    shuffle_partitions = int(
        products.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        scorer_input.repartition(max(num_blocks, shuffle_partitions), "block")
        .groupBy("block")
        .applyInArrow(
            make_block_scorer(LEADING_CATEGORIES, NEGLIGIBLE_ODDS), SCORES_SCHEMA
        )
        .selectExpr(
            f"string(code) {KEY}",
            "string(predicted) predicted",
            "explode(behind) behind",
        )
    )


def _compute_word_gains(
    train: DataFrame, categories: DataFrame, smoothing: float
) -> DataFrame:
    """Compute a `word`'s log-likelihood gain per `category`, relative to categories without it."""
    occurrences = train.selectExpr("category", "explode(words) AS word")
    counts = materialize(
        aggregate(occurrences, ["word", "category"], uses="count(*)"), "word-counts"
    )
    total_words = categories.selectExpr("coalesce(sum(length), 0)").first()[0]
    global_counts = aggregate(counts, ["word"], all_uses="sum(uses)")
    lift = f"(uses / length) * ({total_words}D / all_uses)"
    return (
        join_skewed_to_aggregate(counts, global_counts, "word")
        .join(categories, "category")
        .selectExpr("word", "category", f"log1p({1 / smoothing - 1}D * {lift}) AS gain")
    )
