import json
import random
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from nightshelf.model.schemas import AMOUNT, DATE, INT, TEXT, schema_of
from nightshelf.operators.snapshot import build_snapshot
from nightshelf.sources import delimited, json_lines
from nightshelf.sources.settings import read_configured_sources
from nightshelf.sources.tables import (
    read_table,
    conform_to_schema,
)
from tests.support import collect_multiset, collect_dict, create_df


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*'a "\\\n\r\t,#\0é😀\ufeff', "\r\n"]

    def generate_value():
        text = "".join(rng.choices(fragments, k=rng.randrange(5)))
        return None if rng.random() < 0.1 else text

    schema = schema_of(a=TEXT, b=TEXT, c=TEXT)
    rows = [(generate_value(), generate_value(), generate_value()) for _ in range(3000)]
    delimited.csv_writer(create_df(spark, schema, rows)).save(str(tmp_path / "csv"))
    assert collect_multiset(
        delimited.csv_reader(spark, schema).load(str(tmp_path / "csv"))
    ) == Counter(rows)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic export whose last four records are deliberately malformed.
    export_path = tmp_path / "items.csv"
    export_path.write_text(
        'code,price,since\n007  ,1.50,1753-01-01\n"",,\nB,CALL,2020-01-01\nC,1,soon\nD,1\nE,1,,x\n'
    )
    schema = schema_of(code=TEXT, price=AMOUNT, since=DATE)
    result = delimited.load_erp_export(
        spark, str(export_path), schema, str(tmp_path / "loaded")
    )
    assert set(collect_multiset(result.loaded)) == {
        ("007", Decimal("1.50"), date(1753, 1, 1)),
        ("", None, None),
    }
    assert collect_dict(result.quarantined, "record", "bad_column") == {
        "B,CALL,2020-01-01": "price",
        "C,1,soon": "since",
        "D,1": None,
        "E,1,,x": None,
    }


def test_rejects_export_with_mismatched_header(spark, tmp_path):
    (tmp_path / "items.csv").write_text("price,code\n1,A\n")
    records = delimited.parse_csv(
        spark, str(tmp_path), schema_of(code=TEXT, price=AMOUNT)
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        records.collect()


def test_json_export_round_trips_table(spark, awkward_dir, tmp_path):
    table = read_table(spark, awkward_dir, "last_snapshot")
    json_lines.write_export(table, str(tmp_path / "export"))
    assert collect_multiset(
        json_lines.read_export(spark, str(tmp_path / "export"), table.schema)
    ) == collect_multiset(table)


def test_load_responses_quarantines_malformed_lines_and_deduplicates(spark, tmp_path):
    # Synthetic lines; all but the first are deliberately malformed.
    valid_line = (
        '{"response_id": 1, "run_id": 2, "received_at": "2025-03-09T02:30:00.000001"}'
    )
    malformed_lines = [
        valid_line[:-10],
        valid_line + " x",
        f"[{valid_line}]",
        '{"run_id": "one"}',
        "null",
        " <html> ",
        "",
    ]
    lines_df = create_df(
        spark,
        "value string",
        [(line,) for line in [valid_line, valid_line, *malformed_lines]],
    )
    result = json_lines.load_responses(lines_df, str(tmp_path / "load"))
    loaded_df = result.loaded.selectExpr(
        "response_id", "deliveries", "string(received_at)"
    )
    assert collect_multiset(loaded_df) == {(1, 2, "2025-03-09 02:30:00.000001"): 1}
    assert collect_multiset(result.quarantined) == Counter(
        (line,) for line in malformed_lines
    )


def test_values_requiring_lossy_cast_are_quarantined(spark, tmp_path):
    bad_columns = {
        "19.999,2020-01-01": "price",
        "1e3,2020-01-01": "price",
        "19.99,2020": "day",
        "19.99,2020-01-01 junk": "day",
        "19.99,2020-02-30": "day",
        "-19.9900 ,2020-01-01 ": None,
        ",": None,
    }
    lines = (f"{i},{values}\n" for i, values in enumerate(bad_columns))
    (tmp_path / "export.csv").write_text("code,price,day\n" + "".join(lines))
    parsed_df = delimited.parse_csv(
        spark, str(tmp_path), schema_of(code=TEXT, price=AMOUNT, day=DATE)
    )
    rows = sorted(parsed_df.collect())
    assert [row.bad_column for row in rows] == list(bad_columns.values())
    assert (rows[5].price, rows[5].day) == (Decimal("-19.99"), date(2020, 1, 1))


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        ({"tables": {"erp_item": "Article"}}, "lacks the table Article"),
        (
            {"columns": {"erp_item": {"udf_upc": "Bar Code"}}},
            "lacks the columns Bar Code",
        ),
        ({"columns": {"erp_item": {"upc": "udf_upc"}}}, "unknown names: erp_item.upc"),
        ({"format": "xml"}, "must be parquet or csv"),
        ({"jdbc": "ERP"}, "either a folder or a jdbc"),
    ],
)
def test_invalid_settings_raise_descriptive_error(
    spark, awkward_dir, tmp_path, names, complaint
):
    settings = {
        "erp": {"folder": awkward_dir, **names},
        "content": {"folder": awkward_dir},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match=complaint):
        read_configured_sources(spark, str(tmp_path / "settings.json"))


@pytest.mark.parametrize(
    ("declared", "fitting", "loaded", "misfit"),
    [
        (AMOUNT, "19.9900", Decimal("19.99"), "19.9990"),
        (AMOUNT, "'19.9'", Decimal("19.90"), "'19.999'"),
        (AMOUNT, "double('NaN')", None, "1e11"),
        (INT, "2.0D", 2, "2.7D"),
        (INT, "5L", 5, "5000000000L"),
        (
            DATE,
            "TIMESTAMP_NTZ '2020-01-02'",
            date(2020, 1, 2),
            "TIMESTAMP_NTZ '2020-01-02 03:00'",
        ),
    ],
)
def test_conform_to_schema_fails_on_lossy_cast(
    spark, declared, fitting, loaded, misfit
):
    def load_value(value):
        source_df = spark.sql(f"SELECT explode(array({value}, NULL)) AS `Own Name`")
        return conform_to_schema(
            source_df, "Article", schema_of(a=declared), {"a": "Own Name"}
        )

    assert load_value(fitting).collect() == [(loaded,), (None,)]
    with pytest.raises(
        Exception, match="column Own Name of table Article does not fit"
    ):
        load_value(misfit).collect()
