from datetime import date, datetime

import pytest

from nightshelf.jobs.retention import (
    RETENTION_REASON_FIELD,
    archive_old_responses,
    response_table,
)
from nightshelf.operators.failures import open_failures
from nightshelf.operators.nights import track_change_delivery
from nightshelf.operators.responses import product_status
from nightshelf.sources.tables import table_path
from tests.logs import make_response, at, make_duplicated_log
from tests.support import collect_multiset, collect_dict, create_df

SECONDS_PER_DAY = 24 * 3600


def test_archives_only_unneeded_responses_without_data_loss_on_failure(
    spark, tmp_path, monkeypatch
):
    log = response_table(spark, str(tmp_path / "log"))
    log.save(
        make_duplicated_log(
            spark,
            make_response(1, 5, "A", 204),
            make_response(2, 5, "A", 422),
            make_response(3, 5, "A", 200),
            make_response(4, 5, "A", None),
            make_response(5, 6, "never", 422),
            make_response(6, 7, None, 422),
            make_response(7, 8, "accepted later", 204),
            make_response(8, 9, None, 204, run=2),
            make_response(9, 10, "accepted later", 204, run=2),
        )
    )
    archive_dir = str(tmp_path / "archive")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(log, "commit", None)
        archive_old_responses(log, archive_dir, at(10))
    assert (log.read().count(), response_table(spark, archive_dir).read().count()) == (
        18,
        4,
    )

    for _ in range(2):
        archive = archive_old_responses(log, archive_dir, at(10))
        assert sorted(collect_dict(archive.read(), "response_id", "run_id")) == [
            1,
            2,
            6,
            7,
        ]
    expected_reasons = {
        3: "last_accepted",
        4: "open_failure",
        5: "open_failure",
        8: "recent",
        9: "recent",
    }
    assert (
        collect_dict(
            log.read(also=[RETENTION_REASON_FIELD]), "response_id", "kept_because"
        )
        == expected_reasons
    )


def test_archiving_preserves_product_statuses_and_open_failures(
    spark, tmp_path, awkward_dir
):
    log = response_table(spark, str(tmp_path / "log"))
    full_log_df = log.read(log.commit([table_path(awkward_dir, "pim_response")]))
    archive = archive_old_responses(
        log, str(tmp_path / "archive"), datetime(2030, 1, 1)
    )
    assert (
        collect_multiset(log.read()) + collect_multiset(archive.read())
        == collect_multiset(full_log_df.distinct())
        != collect_multiset(log.read())
    )
    for build_report in (open_failures, product_status):
        assert collect_multiset(build_report(log.read())) == collect_multiset(
            build_report(full_log_df)
        )


def test_each_change_is_traced_to_the_first_run_that_delivered_both_phases(spark):
    titles = {"A": "abc", "returns": "x x", "idle": "xxy", "same": "xxx"}
    rows = [
        (code, title, date(2025, 1, day))
        for code, daily_titles in titles.items()
        for day, title in zip((1, 2, 4), daily_titles)
        if title != " "
    ]
    archive = create_df(
        spark, "item_code string, title string, snapshot_date date", rows * 2
    )
    log = make_duplicated_log(
        spark,
        # Run 9 started the day before the first snapshot, so it cannot have delivered any changes.
        make_response(1, -1, None, 204, run=9),
        make_response(2, 1, "A", 204, run=9),
        make_response(3, 1, "A", 204, run=9, phase="associations"),
        make_response(4, SECONDS_PER_DAY, "A", 204, run=8),
        make_response(5, 3 * SECONDS_PER_DAY, "A", 422, run=2),
        make_response(6, 3 * SECONDS_PER_DAY, "A", 204, run=2),
        make_response(7, 3 * SECONDS_PER_DAY, "A", 204, run=2, phase="associations"),
        make_response(8, 3 * SECONDS_PER_DAY, "A", 422, run=3),
        make_response(9, 3 * SECONDS_PER_DAY, "returns", None, run=3),
    )
    assert sorted(collect_multiset(track_change_delivery(archive, log)).elements()) == [
        ("A", date(2025, 1, 2), "update", "delivered", 2, 2, 3),
        ("A", date(2025, 1, 4), "update", "delivered", 1, 2, 1),
        ("idle", date(2025, 1, 4), "update", "never_sent", 0, None, None),
        ("returns", date(2025, 1, 4), "insert", "failing", 1, None, None),
    ]
