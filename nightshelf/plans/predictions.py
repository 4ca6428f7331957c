"""Suggestions from models trained on the saved snapshot. Predictions use a 20% label holdout."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.learning.categories import suggest_categories
from nightshelf.learning.risk import learn_rejection_rules, score_rejection_risk
from nightshelf.learning.weights import estimate_ship_weights
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.sources.tables import read_table


def _read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferred_rows(read_table(spark, tables_dir, "last_snapshot"))


def category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each product's top-level shopping category from its text."""
    return suggest_categories(_read_products(spark, tables_dir))


def ship_weight_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each product's shipping weight to impute missing values and flag outliers."""
    return estimate_ship_weights(_read_products(spark, tables_dir))


def rejection_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each product's rejection probability from past PIM responses."""
    log_df = read_table(spark, tables_dir, "pim_response")
    return score_rejection_risk(_read_products(spark, tables_dir), log_df)


def rejection_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the PIM's likely validation rules, so they can be checked before publishing."""
    log_df = read_table(spark, tables_dir, "pim_response")
    return learn_rejection_rules(_read_products(spark, tables_dir), log_df)
