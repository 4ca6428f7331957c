import json
import re
import shutil

import pytest

from nightshelf import cli
from nightshelf.jobs.nightly import snapshot_state
from nightshelf.streaming.products import ContentUpsert
from nightshelf.transports.remote import RemotePim


@pytest.fixture
def tables(spark, data_dir):
    return str(data_dir / "sf0.001")


def test_plans_command_lists_descriptions(capsys):
    cli.main(["plans"])
    assert (
        "The products that were added, changed or removed." in capsys.readouterr().out
    )


def test_sync_fails_fast_without_credentials(tables, tmp_path, monkeypatch):
    monkeypatch.delenv("PIM_BASE_URL", raising=False)
    with pytest.raises(SystemExit, match="PIM_BASE_URL"):
        cli.main(
            [
                "sync",
                "--tables",
                tables,
                "--state",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
    assert list(tmp_path.iterdir()) == []


def test_databases_option_requires_jdbc_urls(tmp_path, monkeypatch):
    monkeypatch.delenv("ERP_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="ERP_JDBC_URL"):
        cli.main(["seed", "--databases", "--state", str(tmp_path)])


def test_pause_resume_and_resend(spark, tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(RemotePim, "from_environment", RemotePim.dry_run)
    common_args = ["--tables", tables, "--output", f"{tmp_path}/output"]
    sync_args = [
        "sync",
        *common_args,
        "--state",
        f"{tmp_path}/state",
        "--run-date",
        "2025-03-07",
    ]
    state = snapshot_state(spark, f"{tmp_path}/state")

    cli.main([*sync_args, "--stop-after", "record_documents"])
    assert "accepted" not in capsys.readouterr().out
    assert state.versions() == []

    cli.main(sync_args)
    assert "accepted" in capsys.readouterr().out
    assert state.versions() == [1]

    cli.main(["resend", *common_args, "--run-id", "1"])
    assert "failed" in capsys.readouterr().out


def test_stream_items_emits_no_changes_for_seeded_items(
    spark, tables, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(f"{tables}/erp_item.parquet", tmp_path / "inbox/items.parquet")
    args = ["--tables", tables, "--state", f"{tmp_path}/state"]
    cli.main(["seed", *args])
    cli.main(
        [
            "stream-items",
            *args,
            "--inbox",
            f"{tmp_path}/inbox",
            "--folder",
            str(tmp_path),
        ]
    )
    cli.main(["locate", f"{tmp_path}/outbox"])
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).isEmpty()


def test_stream_processes_available_data_and_terminates(spark, tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{tables}/web_product_info.parquet", tmp_path / "inbox/edits.parquet"
    )
    cli.main(
        ["stream", "content", "--inbox", f"{tmp_path}/inbox", "--folder", str(tmp_path)]
    )
    assert not ContentUpsert(spark, str(tmp_path)).result().isEmpty()


def test_backfill_validates_and_applies_map_file(
    spark, tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(RemotePim, "from_environment", RemotePim.dry_run)
    snapshot_state(spark, f"{tmp_path}/state").commit(
        [f"{tables}/last_snapshot.parquet"]
    )
    args = [
        "--state",
        f"{tmp_path}/state",
        "--output",
        f"{tmp_path}/output",
        "--run-id",
        "1",
    ]

    def run_backfill(**attribute):
        (tmp_path / "map.json").write_text(json.dumps({"attributes": [attribute]}))
        cli.main(["backfill", *args, "--map", f"{tmp_path}/map.json"])

    with pytest.raises(SystemExit, match="unknown columns: udf_ebay"):
        run_backfill(code="OnEbay", column="udf_ebay")
    with pytest.raises(SystemExit, match="no night up to 2020-01-01"):
        cli.main(["rollback", *args, "--tables", tables, "--to", "2020-01-01"])
    run_backfill(code="OnEbay", column="udf_isebay", kind="flag")
    assert "204" in capsys.readouterr().out


def test_repair_from_export_and_archive_responses(
    tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(RemotePim, "from_environment", RemotePim.dry_run)
    catalog_args = [
        "--catalog",
        f"{tmp_path}/catalog",
        "--export",
        f"{tables}/pim_product.parquet",
    ]
    cli.main(
        [
            "repair",
            "--tables",
            tables,
            *catalog_args,
            "--output",
            str(tmp_path),
            "--run-id",
            "1",
        ]
    )
    assert "true" in capsys.readouterr().out
    dir_args = ["--log", f"{tmp_path}/log", "--archive", f"{tmp_path}/archive"]
    add_args = ["--add", f"{tmp_path}/responses"]
    cli.main(["archive-responses", *dir_args, *add_args, "--before", "2999-01-01"])
    assert re.match(
        "[1-9][0-9]+ responses are live and 0 archived", capsys.readouterr().out
    )
