import tracemalloc
from collections import Counter
from functools import partial
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from nightshelf.model.schemas import INT, TEXT, schema_of
from nightshelf.sources import csv_records
from nightshelf.sources.csv_folder import CsvFolder
from nightshelf.sources.csv_splits import read_split_records
from nightshelf.sources.delimited import csv_writer, parse_csv
from tests.support import collect_multiset, create_df

SCHEMA = schema_of(a=TEXT, b=TEXT, n=INT)
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def test_file_with_quoted_newlines_is_read_in_multiple_splits(
    spark, tmp_path, settings
):
    rng = Random(1)
    tokens = [*'a "\\\n\n\r\t,#\0é😀\ufeff', "\r\n", '","', "a,b,n\n"]

    def generate_value():
        text = "".join(rng.choices(tokens, k=rng.randrange(6)))
        return None if rng.random() < 0.1 else text

    rows = [(generate_value(), generate_value(), i) for i in range(3_000)]
    rows[1_000] = ("longer than,several splits,1\n" * 500, "x" * 5_000, None)
    csv_writer(create_df(spark, SCHEMA, rows * 2).coalesce(1)).save(
        str(tmp_path / "export")
    )
    (csv_path,) = map(str, tmp_path.glob("export/*.csv"))

    settings(
        {SPLIT_SIZE_KEY: "2001", "spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    )
    assert (
        len(
            collect_multiset(
                spark.read.text(csv_path).selectExpr("spark_partition_id()")
            )
        )
        > 50
    )
    assert read_split_records(spark, [csv_path], SCHEMA.names).irregular == []
    assert collect_multiset(parse_csv(spark, csv_path, SCHEMA)) == Counter(
        (*row, None, None) for row in rows * 2
    )


# Synthetic CSV exports, most of them intentionally malformed.
REGULAR_FILES = {
    "misfits": b'a,b,n\n1,2\n"x\ny",2,3,4\nx,"y\n",soon\n\n \n,,\n"","",""\nlast,line,1',
    "windows": b'\xef\xbb\xbf"A",b,N\r\n"x\r\ny\n","z",1\r\n\r\nplain,"q""",\r\n',
    "latin [1]": b'a,b,n\nCaf\xe9,"\xe8\n\xe8",1\ncarriage,return\r,2\n',
    "header only": b'"a","b","n"\n',
}
IRREGULAR_FILES = {
    "inches": b'a,b,n\n12" ruler,x,1\n"two\nlines",y,2\n6" ruler,z,3\n',
    "text after a quote": b'a,b,n\n"x"y,z,1\n"two\nlines",y,2\n',
    "cut short": b'a,b,n\nx,y,1\nx,"never\nclosed,2\n',
    "old line ends": b'a,b,n\rx,"y\rz",1\rx,y,2\r',
    "noncharacter": "a,b,n\nx\uffffy,z,1\n".encode(),
}


def test_split_and_whole_file_reads_match_for_edge_case_files(
    spark, tmp_path, settings
):
    for name, content in (
        REGULAR_FILES | IRREGULAR_FILES | {"small": b"a,b,n\n,,1"}
    ).items():
        (tmp_path / name).write_bytes(content)
    unsplit_rows = collect_multiset(parse_csv(spark, str(tmp_path), SCHEMA))
    settings({SPLIT_SIZE_KEY: "11"})
    assert collect_multiset(parse_csv(spark, str(tmp_path), SCHEMA)) == unsplit_rows
    irregular_paths = read_split_records(spark, [str(tmp_path)], SCHEMA.names).irregular
    assert {path.rpartition("/")[2] for path in irregular_paths} == set(IRREGULAR_FILES)


def test_records_are_read_in_place_despite_later_config_changes(
    spark, tmp_path, settings
):
    rows = [f'"line\n{i}",x,{i}' for i in range(400)]
    (tmp_path / "items.csv").write_text("\n".join(["a,b,n", *rows]))
    settings({SPLIT_SIZE_KEY: "1000"})
    records_df = read_split_records(spark, [str(tmp_path)], SCHEMA.names).records
    settings({SPLIT_SIZE_KEY: "700"})
    assert records_df.sparkSession is spark
    assert collect_multiset(records_df) == Counter(zip(rows))
    scratch_files = [
        path for path in records_df.inputFiles() if not path.endswith(".csv")
    ]
    assert (
        spark.read.parquet(*scratch_files)
        .selectExpr("sum(length(head || tail))")
        .first()[0]
        < 300
    )


def test_oversized_quoted_field_falls_back_to_whole_file_read(
    spark, tmp_path, settings, monkeypatch
):
    value = "line\n" * 99
    (tmp_path / "items.csv").write_text(f'a,b,n\n"{value}",x,1\n')
    settings({SPLIT_SIZE_KEY: "200"})
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    assert len(read_split_records(spark, [str(tmp_path)], SCHEMA.names).irregular) == 1
    assert collect_multiset(parse_csv(spark, str(tmp_path), SCHEMA)) == {
        (value, "x", 1, None, None): 1
    }


def test_split_read_rejects_mismatched_header(spark, tmp_path, settings):
    (tmp_path / "items.csv").write_text("b,a,n\n" + "x,y,1\n" * 9)
    settings({SPLIT_SIZE_KEY: "30"})
    with pytest.raises(Exception, match="CSV header does not conform"):
        parse_csv(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("split_size", ["16", "1m"])
def test_source_maps_columns_by_header_and_fails_on_bad_records(
    spark, tmp_path, settings, split_size
):
    def read_with_record(last_record):
        csv_text = f'New Style,note,PRODUCT_LINE\n1,"a\nb",A\n{last_record}'
        (tmp_path / "Brands.csv").write_text(csv_text)
        column_mapping = {"web_product_line": {"is_new_style": "New Style"}}
        source = CsvFolder(
            str(tmp_path), {"web_product_line": "Brands"}, column_mapping
        )
        return collect_multiset(*source.read_tables(spark, "web_product_line"))

    settings({SPLIT_SIZE_KEY: split_size})
    assert read_with_record(',,""') == {("A", True): 1, ("", None): 1}
    # Both records are intentionally malformed.
    for record, error_message in (
        ("0,cut", "too many values: 0,cut"),
        ("yes,,B", "column New Style"),
    ):
        with pytest.raises(Exception, match=error_message):
            read_with_record(record)


def generate_line_batches(splits, batches_per_split, lines):
    for split in splits:
        rows = [
            {"file": "items.csv", "split": split, "size": 1, "line": line}
            for line in lines
        ]
        yield from [pa.RecordBatch.from_pylist(rows)] * batches_per_split


BROADCAST_SPLIT_STATES = SimpleNamespace(
    value={("items.csv", split, 1): (False, False) for split in range(3)}
)
INNER_RECORDS_TASK = partial(csv_records.inner_records, BROADCAST_SPLIT_STATES)


@pytest.mark.parametrize(
    "task", [csv_records.survey_splits, INNER_RECORDS_TASK], ids=["survey", "cut"]
)
def test_task_consumes_all_input_before_yielding(task):
    input_batches = generate_line_batches(
        range(3), 4, [b'"two', b'lines",x,1', b"x,y,2"]
    )
    assert len(next(task(input_batches))) > 0
    assert list(input_batches) == []
    assert list(task(input_batches)) == []


def test_buffered_records_are_preserved_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_WAITING_BYTES", 1 << 20)
    lines = [b"%s,y,%d" % (b"x" * 1_000, i) for i in range(100)]
    record_counts = Counter()
    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    list(INNER_RECORDS_TASK(generate_line_batches([0], 1, lines)))
    tracemalloc.start()
    try:
        for batch in INNER_RECORDS_TASK(generate_line_batches([0], 300, lines)):
            record_counts.update(batch["record"].to_pylist())
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
        _, python_peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_counts == Counter(line + b"\n" for line in (lines * 300)[1:])
    assert python_peak + arrow_peak < 8 << 20
