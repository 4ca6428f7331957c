"""Standalone plans that publish documents outside the nightly job."""

import os

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import literal
from nightshelf.jobs.resend import resend_failures
from nightshelf.plans.inputs import RUN_ID, create_outputs, materialize_documents
from nightshelf.sinks import publish
from nightshelf.sources.tables import read_sources, read_table
from nightshelf.transports.remote import RemotePim
from nightshelf.transports.stand_in import (
    single_item_pim,
    stand_in_pim,
    with_size_limit,
)

_ANSWER = ("identifier", "phase", "status_code", "message")


def publish_documents(
    spark: SparkSession, tables_dir: str, batch_size: int = 100
) -> DataFrame:
    """Publish today's changes in batches, values before associations, and return all responses."""
    documents_df = materialize_documents(spark, tables_dir)
    limits = publish.RequestLimits(batch_size)
    responses_df = publish.publish(
        documents_df, stand_in_pim, create_outputs(spark), RUN_ID, limits
    )
    return responses_df.select(*_ANSWER)


def publish_size_limited(
    spark: SparkSession, tables_dir: str, pim_bytes: int = 8_000
) -> DataFrame:
    """Publish today's changes to a PIM with an unknown size limit; only oversized payloads fail."""
    pim = with_size_limit(stand_in_pim, pim_bytes)
    documents_df = materialize_documents(spark, tables_dir)
    return publish.publish(documents_df, pim, create_outputs(spark), RUN_ID).select(
        *_ANSWER
    )


def publish_to_remote_pim(
    spark: SparkSession, tables_dir: str, max_concurrent: int = 8
) -> DataFrame:
    """Publish today's changes to the live PIM at `PIM_BASE_URL`, using environment credentials.

    If that variable is unset, the same HTTP client runs in dry-run mode and opens no connection.
    The `sent_to` column shows which mode was used.
    """
    pim = (
        RemotePim.from_environment()
        if "PIM_BASE_URL" in os.environ
        else RemotePim.dry_run()
    )
    documents_df = materialize_documents(spark, tables_dir)
    limits = publish.RequestLimits(max_concurrent=max_concurrent)
    responses_df = publish.publish(
        documents_df, pim, create_outputs(spark), RUN_ID, limits
    )
    return responses_df.selectExpr(*_ANSWER, f"{literal(pim.base_url)} AS sent_to")


def upsert_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert today's changes one request at a time, logging failures without aborting."""
    documents_df = materialize_documents(spark, tables_dir)
    return publish.upsert_per_item(
        documents_df, single_item_pim, create_outputs(spark), RUN_ID
    )


def resend_open_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry the products whose latest attempt failed, using today's data."""
    sources = read_sources(spark, tables_dir)
    log_df = read_table(spark, tables_dir, "pim_response")
    return resend_failures(sources, log_df, stand_in_pim, create_outputs(spark), RUN_ID)
