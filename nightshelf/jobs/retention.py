"""Response log retention: archive responses that reports no longer need to keep the log small."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from nightshelf.functions.times import is_between
from nightshelf.model.schemas import PIM_RESPONSE, TEXT
from nightshelf.operators.failures import with_retention_reason
from nightshelf.operators.responses import RESPONSE_DEDUP_KEYS
from nightshelf.storage.scratch import materialize, working_tables
from nightshelf.storage.versioned import VersionedTable

# The live log also stores this column; pass it to `read` as an extra field to include it.
RETENTION_REASON_FIELD = StructField("kept_because", TEXT)


def response_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Open a versioned table of responses, either the live log or an archive."""
    return VersionedTable(spark, table_dir, PIM_RESPONSE)


def archive_old_responses(
    response_log: VersionedTable, archive_dir: str, cutoff: datetime
) -> VersionedTable:
    """Move the responses of runs that ended before `cutoff` to the archive, and return the archive.

    Each product's latest accepted response and any later failures are retained, so its status and
    open failures are unaffected. Responses are deduplicated.

    The archive is committed first and only appends responses it does not already contain. A crash
    between the two commits therefore loses no data, and the next call completes the move.
    """
    archive = response_table(response_log.spark, archive_dir)
    log_version = response_log.latest_version()
    with working_tables():
        classified = materialize(
            with_retention_reason(response_log.read(log_version), cutoff),
            "judged-responses",
        )
        expired = classified.filter("kept_because IS NULL").drop("kept_because")
        start, end = expired.selectExpr("min(received_at)", "max(received_at)").first()
        if start:
            archive_version = archive.latest_version()
            archived = archive.read(archive_version).filter(
                is_between("received_at", start, end)
            )
            staged_dir = archive.stage(
                expired.join(archived, RESPONSE_DEDUP_KEYS, "left_anti")
            )
            archive.commit(
                [*archive.folders(archive_version), staged_dir], archive_version
            )
        response_log.save(classified.filter("kept_because IS NOT NULL"), log_version)
    return archive
