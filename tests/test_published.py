import shutil

import pytest

from nightshelf.storage import files
from nightshelf.storage.published import (
    list_published_versions,
    is_published,
    locate,
    publishing,
    publishing_parts,
    list_unreferenced_drafts,
)


@pytest.fixture(autouse=True, params=["file system", "object store"])
def store(request, monkeypatch):
    """Run each test on the local file system and on a simulated object store without renames."""
    if request.param == "object store":
        monkeypatch.setattr(files, "OBJECT_STORES", {"file"})
        monkeypatch.delattr(files, "move")


def publish(spark, folder, *range_args):
    with publishing(spark, str(folder)) as staging_dir:
        spark.range(*range_args).write.parquet(staging_dir)


def read_published_ids(spark, folder):
    reader = spark.read.schema("id long").option("recursiveFileLookup", "true")
    return sorted(
        row.id for row in reader.parquet(*locate(spark, str(folder))).collect()
    )


def test_interrupt_before_commit_marker_preserves_previous_state(spark, tmp_path):
    for expected_ids in ([], [0, 1]):
        with pytest.raises(KeyboardInterrupt), publishing(
            spark, str(tmp_path)
        ) as staging_dir:
            spark.range(5, 9).write.parquet(staging_dir)
            assert read_published_ids(spark, tmp_path) == expected_ids
            raise KeyboardInterrupt
        assert read_published_ids(spark, tmp_path) == expected_ids
        assert is_published(spark, str(tmp_path)) == bool(expected_ids)
        publish(spark, tmp_path, 2)


def test_publish_does_not_affect_readers_of_earlier_version(spark, tmp_path):
    publish(spark, tmp_path, 2)
    earlier_df = spark.read.parquet(*locate(spark, str(tmp_path)))
    publish(spark, tmp_path, 7, 8)
    assert (earlier_df.count(), read_published_ids(spark, tmp_path)) == (2, [7])
    assert [
        spark.read.parquet(path).count()
        for path in list_published_versions(spark, str(tmp_path))
    ] == [2, 1]
    assert (
        list_unreferenced_drafts(spark, str(tmp_path))
        == list_published_versions(spark, str(tmp_path))[:1]
    )


def test_concurrent_writer_that_commits_second_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path)
    ) as staging_dir:
        spark.range(9).write.parquet(staging_dir)
        publish(spark, tmp_path, 2)
    assert read_published_ids(spark, tmp_path) == [0, 1]


def test_each_partition_commits_atomically_and_can_be_copied(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table"
    create_record = files.create_record

    def write_partitions(start, stop, step=1):
        df = spark.range(start, stop, step).selectExpr(
            "id", "id DIV 10 AS run", "'x' AS during"
        )
        with publishing_parts(spark, str(table_dir), depth=2) as staging_dir:
            df.write.partitionBy("run", "during").parquet(staging_dir)

    def fail_for_run_2(spark, path, record):
        if "/run=2/" in path:
            raise OSError("connection lost")
        create_record(spark, path, record)

    write_partitions(5, 35, 10)
    monkeypatch.setattr(files, "create_record", fail_for_run_2)
    with pytest.raises(OSError, match="connection lost"):
        write_partitions(10, 30)
    assert read_published_ids(spark, table_dir) == [5, *range(10, 20), 25]
    assert list_unreferenced_drafts(spark, str(table_dir)) == []
    copy_dir = shutil.copytree(table_dir, tmp_path / "copy")
    assert read_published_ids(spark, copy_dir / "run=2") == [25]
    assert all(path.startswith(str(copy_dir)) for path in locate(spark, str(copy_dir)))


def test_unversioned_folder_is_read_until_republished(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "run=1"))
    publish(spark, tmp_path / "run=2", 5, 6)
    assert read_published_ids(spark, tmp_path) == [0, 1, 2, 5]
    publish(spark, tmp_path / "run=1", 4, 5)
    assert read_published_ids(spark, tmp_path) == [4, 5]
