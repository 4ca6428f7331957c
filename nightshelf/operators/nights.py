"""Operators for an archive of nightly snapshots with the `SNAPSHOT_ARCHIVE` schema."""

from datetime import date

from pyspark.sql import DataFrame

from nightshelf.functions.digests import content_digest
from nightshelf.functions.sql import array_of, literal, quoted, struct_of
from nightshelf.functions.status import accepted, rejected
from nightshelf.functions.times import date_array
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.phases import PHASES, VALUES
from nightshelf.model.schemas import KEY, SNAPSHOT_DATE
from nightshelf.operators.alerts import get_run_dates
from nightshelf.operators.columns import aggregate, select_columns
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.documents import RowMapping
from nightshelf.operators.responses import (
    IN_EITHER_PHASE,
    response_sort_struct_sql,
    with_errors,
)
from nightshelf.operators.skew import join_skewed_to_aggregate
from nightshelf.storage.scratch import materialize


def list_snapshot_dates(archive: DataFrame) -> list[date]:
    """Return the archive's distinct snapshot dates in ascending order."""
    return sorted(row[0] for row in archive.select(SNAPSHOT_DATE).distinct().collect())


def get_snapshot_for_date(archive: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the snapshot for the given date."""
    return archive.filter(f"{SNAPSHOT_DATE} = DATE '{snapshot_date}'").drop(
        SNAPSHOT_DATE
    )


def preferred_per_night(archive: DataFrame) -> DataFrame:
    """Deduplicate to the preferred row per product and snapshot date.

    Input that is already partitioned by product is not shuffled.
    """
    return select_columns(preferred_rows(archive, per=[SNAPSHOT_DATE]), archive.columns)


def diff_successive_rows(df: DataFrame) -> DataFrame:
    """Compare each row with its product's previous row. Expects one row per product and date.

    Adds `previous_date`, the sorted `changed_columns` and `change_type`, which is 'insert' for a
    product's first row, 'update', or null if nothing differs. Absence from a snapshot does not
    count as a change.
    """
    compared_columns = sorted(set(df.columns) - {KEY, SNAPSHOT_DATE})
    previous_row_sql = f"lag({struct_of([SNAPSHOT_DATE, *compared_columns])}) OVER (PARTITION BY {KEY} ORDER BY {SNAPSHOT_DATE})"
    diff_exprs = (
        f"IF({quoted(column)} <=> {quoted(column, 'earlier')}, NULL, {literal(column)})"
        for column in compared_columns
    )
    changed_columns_sql = (
        f"IF(earlier IS NULL, NULL, array_join({array_of(diff_exprs)}, ','))"
    )
    change_type_sql = (
        "IF(previous_date IS NULL, 'insert', IF(changed_columns = '', NULL, 'update'))"
    )
    return (
        df.selectExpr("*", f"{previous_row_sql} AS earlier")
        .selectExpr(
            "*",
            f"earlier.{SNAPSHOT_DATE} AS previous_date",
            f"{changed_columns_sql} AS changed_columns",
        )
        .selectExpr("* EXCEPT (earlier)", f"{change_type_sql} AS change_type")
    )


def get_nightly_upserts(archive: DataFrame) -> DataFrame:
    """Return the `change_type` of each product inserted or updated between consecutive snapshots.

    Unlike in `diff_successive_rows`, a product missing from the previous snapshot is an insert.
    """
    dates_sql = date_array(list_snapshot_dates(archive))
    digest_sql = content_digest(
        field for field in archive.schema if field.name not in (KEY, SNAPSHOT_DATE)
    )
    previous_row_sql = f"lag(struct(night_no, digest)) OVER (PARTITION BY {KEY} ORDER BY {SNAPSHOT_DATE}) AS earlier"
    change_type_sql = """CASE WHEN earlier.night_no IS DISTINCT FROM night_no - 1 THEN 'insert'
                   WHEN earlier.digest <> digest THEN 'update' END"""
    return (
        preferred_per_night(archive)
        .selectExpr(
            KEY,
            SNAPSHOT_DATE,
            f"array_position({dates_sql}, {SNAPSHOT_DATE}) night_no",
            f"{digest_sql} digest",
        )
        .selectExpr("*", previous_row_sql)
        .filter("night_no > 1")
        .selectExpr(
            f"{KEY} AS identifier", SNAPSHOT_DATE, f"{change_type_sql} AS change_type"
        )
        .filter("change_type IS NOT NULL")
    )


def track_change_delivery(archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Match each upsert to the first run on or after its date that delivered the product.

    Upserts come from `get_nightly_upserts`. A run delivers a product if its latest responses in
    both phases have an accepted status. `attempts` counts the runs that tried up to that point, and
    `state` is 'delivered', 'failing' or 'never_sent'.

    A product's changes and attempts are unioned and scanned in reverse chronological order. This
    needs one row per snapshot and one per run, whereas a join would produce one for every pair.
    """
    outcome_sql = response_sort_struct_sql(f"{accepted()} AS ok")
    latest_outcome_exprs = {
        phase: f"max({outcome_sql}) FILTER (WHERE phase = '{phase}')"
        for phase in PHASES
    }
    outcomes = aggregate(
        responses.filter(IN_EITHER_PHASE),
        ["identifier", "run_id"],
        **latest_outcome_exprs,
    )
    run_starts = aggregate(responses, ["run_id"], started="min(received_at)")
    attempts = join_skewed_to_aggregate(
        outcomes.filter("identifier IS NOT NULL"), run_starts, "run_id"
    ).selectExpr(
        *("identifier", "run_id", "started"),
        f"date(started) AS {SNAPSHOT_DATE}",
        f"{' AND '.join(f'`{phase}`.ok' for phase in PHASES)} AS delivered",
    )
    window_sql = f"""OVER (PARTITION BY identifier ORDER BY {SNAPSHOT_DATE} DESC, started DESC NULLS LAST,
                      run_id DESC ROWS UNBOUNDED PRECEDING)"""
    delivery_sql = f"IF(delivered, struct(run_id, {SNAPSHOT_DATE} AS day, ahead), NULL)"
    return (
        get_nightly_upserts(archive)
        .unionByName(attempts, allowMissingColumns=True)
        .selectExpr("*", f"count(run_id) {window_sql} AS ahead")
        .selectExpr("*", f"last({delivery_sql}, true) {window_sql} AS next")
        .filter("change_type IS NOT NULL")
        .selectExpr(
            *("identifier", SNAPSHOT_DATE, "change_type"),
            "IF(next IS NOT NULL, 'delivered', IF(ahead > 0, 'failing', 'never_sent')) AS state",
            "ahead - coalesce(next.ahead - 1, 0) AS attempts",
            "next.run_id AS delivered_run",
            f"datediff(next.day, {SNAPSHOT_DATE}) AS delay_days",
        )
    )


def get_rejected_values(
    responses: DataFrame, archive: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return the sent and latest text of each attribute rejected in a run's last values response.

    Each run is matched to the latest snapshot on or before its first response. `state` is 'unknown'
    if the product is missing from that snapshot, 'gone' if it is missing from the archive's latest
    snapshot, and otherwise 'unchanged' or 'edited'.
    """
    dates_sql = date_array(list_snapshot_dates(archive))
    as_of_date_sql = (
        f"array_max(filter({dates_sql}, night -> night <= run_date)) AS {SNAPSHOT_DATE}"
    )
    runs = get_run_dates(responses).selectExpr("run_id", as_of_date_sql).dropna()
    errors = materialize(
        join_skewed_to_aggregate(_get_rejected_attributes(responses), runs, "run_id"),
        "errors",
    )

    latest_date_sql = f"array_max({dates_sql})"
    lookup_dates_sql = (
        f"explode(array({SNAPSHOT_DATE}, {latest_date_sql})) AS {SNAPSHOT_DATE}"
    )
    lookup_keys = errors.selectExpr(f"identifier AS {KEY}", lookup_dates_sql)
    snapshot_rows = preferred_per_night(
        join_skewed_to_aggregate(
            archive, lookup_keys.distinct(), [KEY, SNAPSHOT_DATE], "left_semi"
        )
    )
    attribute_texts = RowMapping(attribute_map, snapshot_rows.schema).texts()
    attribute_texts = materialize(
        snapshot_rows.selectExpr(
            f"{KEY} AS identifier", SNAPSHOT_DATE, f"{attribute_texts} AS sent"
        ),
        "texts",
    )
    latest_texts = attribute_texts.filter(
        f"{SNAPSHOT_DATE} = {latest_date_sql}"
    ).selectExpr("identifier", "sent AS latest")

    codes_sql = array_of(
        literal(attribute.code) for attribute in attribute_map.attributes
    )
    index_sql = f"int(array_position({codes_sql}, attribute)) - 1"
    return (
        errors.join(attribute_texts, ["identifier", SNAPSHOT_DATE], "left")
        .join(latest_texts, "identifier", "left")
        .selectExpr(
            *("run_id", "identifier", "attribute", "message", SNAPSHOT_DATE),
            f"get(sent, {index_sql}) AS sent_data",
            f"get(latest, {index_sql}) AS latest_data",
            """CASE WHEN sent IS NULL THEN 'unknown' WHEN latest IS NULL THEN 'gone'
                    WHEN sent_data <=> latest_data THEN 'unchanged' ELSE 'edited' END AS state""",
        )
    )


def _get_rejected_attributes(responses: DataFrame) -> DataFrame:
    key_columns = ["run_id", "identifier"]
    values_responses = responses.filter(
        f"phase = '{VALUES}' AND identifier IS NOT NULL"
    )
    rejected_keys = values_responses.filter(rejected()).select(*key_columns).distinct()
    latest_response_sql = (
        f"max({response_sort_struct_sql('status_code', 'message', 'errors_json')})"
    )
    latest_responses = aggregate(
        join_skewed_to_aggregate(values_responses, rejected_keys, key_columns),
        key_columns,
        last=latest_response_sql,
    )
    rejections = with_errors(
        latest_responses.select(*key_columns, "last.*").filter(rejected())
    )
    errors = rejections.selectExpr(*key_columns, "inline(errors)").filter(
        "attribute IS NOT NULL"
    )
    return aggregate(errors, [*key_columns, "attribute"], message="min(message)")
