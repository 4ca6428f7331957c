"""Small synthetic tables in which nearly every row covers an edge case.

They include codes that collide after trimming, duplicate keys, tied timestamps, nulls in any value,
and strings with line breaks, control characters and deliberately malformed JSON.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightshelf.model import schemas
from nightshelf.model.attributes import ATTRIBUTES
from nightshelf.plans.shared_sql import WITH_PRODUCTS

EDGE_CASE_CODES = [
    "",
    "nan",
    "007",
    "a'b",
    'q"r\\',
    "x\ny",
    " lead",
    "é",
    "É",
    "Ａ",
    "😀",
    "p-1",
]
CODES = [f"P-{number}" for number in range(70)] + EDGE_CASE_CODES
DELETED_CODES = [f"OLD-{number}" for number in range(8)]
PRODUCT_LINES = ["AAA", "BBB", "aaa", "", "C/D"]
VENDORS = ["001", "01", "002", ""]

TEXTS = [
    *(
        "",
        "nan",
        "NaN",
        " ",
        "nan ",
        "plain",
        "Plain",
        " both ",
        "0",
        "a,b",
        "a\tb\t",
        "${x}",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "two\nlines\r\n",
        "\x00\x1f\x7f",
        "bad \ufffd",
        "\u2028",
        "😀",
    ),
    "Ａ",
]
VALUES_BY_TYPE = {
    schemas.TEXT: TEXTS,
    schemas.AMOUNT: list(
        map(Decimal, ("0.00", "0.50", "19.90", "-3.10", "7.00", "9999999999.99"))
    ),
    schemas.DATE: [date(1753, 1, 1), date(2024, 2, 29), date(9999, 12, 31)],
    # Two of these timestamps do not exist in time zones that start DST on this date.
    schemas.TIME: [
        datetime(2024, 3, 10, *time) for time in ((2, 30), (2, 30, 0, 500), (3, 10))
    ],
    schemas.INT: [0, -1, 12, 2**31 - 1],
    schemas.LONG: [0, 5, 2**40],
    schemas.BOOLEAN: [True, False],
}
VALUES_BY_COLUMN = {
    "product_line": PRODUCT_LINES,
    "primary_vendor_no": VENDORS,
    "product_type": ["D", "D", "F", "d", ""],
    "category2": ["NEW", "NEW", "USED", "new"],
    "udf_upc": [f"{n:012d}" for n in range(40)]
    + ["", "nan", "123", "1" * 12 + "\n", "١" * 12],
    "udf_gtin14": [f"{n:014d}" for n in range(0, 200, 3)] + ["", "x" * 14],
    "udf_replacement_item": CODES + DELETED_CODES,
    "title70": [*TEXTS, "😀" * 70, "😀" * 71],
    "description": [*TEXTS, "😀" * 4000, "x" * 4001],
    "product_url": [
        "",
        "nan",
        "a.example/pricelist",
        "a.example/PriceList",
        "https://a.example",
    ],
    "google_product_category": [
        "A > B > C",
        "A > D",
        "A>B",
        " > A",
        "E > F",
        "nan",
        "",
        "nan > x",
    ],
    **{
        field.name: ["Y", "N", "N", "y", ""]
        for field in schemas.ERP_ITEM
        if field.name.startswith(
            ("udf_is", "udf_rfq", "udf_shipping", "udf_on_", "inactive")
        )
    },
}
ERROR_LISTS = [
    '[{"property": "values", "attribute": "UPC", "message": "bad \\"x\\""}]',
    ' [{"message": "m"}, {"message": "m"}, {"attribute": null, "extra": 1}] ',
    '[{"property": 3, "attribute": true, "message": {"a":[1,2]}}]',
    '[{"Message": "wrong case"}]',
    *(
        "[]",
        "[null]",
        '[{"message": "m"}, 1]',
        '{"message": "m"}',
        '[{"message": "m"}] trailing',
    ),
    *(
        '[{"message": "m"}',
        "[{'message': 'm'}]",
        '[{"message": "m"}]]',
        "",
        "<html>",
        "null",
    ),
]
RECEIPT_BODIES = [
    '{"data": [{"id": "TK-1"}]}',
    '{"data": [{"owner": {"id": "no"}, "id": "TK-\\u00e9"}, {"id": "later"}]}',
    *(
        '{"data": [{"id": 5}]}',
        '{"data": [{"id": ""}]}',
        '{"data": [{"ID": "x"}]}',
        '{"data": []}',
    ),
    *(
        '{"data": {"id": "x"}}',
        '[{"data": [{"id": "x"}]}]',
        '{"data": [{"id": "TK-2"}, 7]}',
    ),
    *(
        '{"data": [{"id": "x"}]',
        '{"data": [{"id": "x"}]} junk',
        '{"data": [null, {"id": "x"}]}',
    ),
    "",
]
CATALOG_AMOUNTS = [
    "19.9",
    "019.9000",
    f"19.9{'0' * 41}1",
    "-0",
    ".5",
    "0.5",
    "7",
    "7.",
    "+7",
    "70",
]


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def one_of(self, values, null_rate=0.15):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def some(self, values, fraction):
        return [value for value in values if self.random.random() < fraction]

    def value(self, field):
        if field.name in ("main_units", "accessories", "related_products"):
            pool = [*CODES, *DELETED_CODES, " P-2", "unknown"]
            entries = self.random.choices(
                pool, k=self.random.choice([0, 0, 0, 1, 1, 2])
            )
            return self.one_of(
                [separator.join(entries * 2) for separator in "|,"] + entries
            )
        return self.one_of(
            VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[field.dataType]
        )

    def row(self, schema, **overrides):
        return {
            f.name: overrides[f.name] if f.name in overrides else self.value(f)
            for f in schema
        }

    def paddings(self, code):
        return [
            code + " " * n
            for n in self.random.sample(range(3), self.one_of([1] * 5 + [2], 0))
        ]

    def pad_values(self, row):
        return {
            name: (
                value + " "
                if isinstance(value, str) and self.random.random() < 0.1
                else value
            )
            for name, value in row.items()
        }

    def web_rows(self, schema, keys):
        rows = [
            self.row(schema, **{schema.names[0]: key})
            for key in keys
            for _ in range(self.random.choice([0, 1, 1, 1, 1, 1, 2, 3]))
        ]
        last_field = schema[-1]
        near_duplicates = [
            row | {last_field.name: self.value(last_field)}
            for row in self.some(rows, 0.1)
        ]
        return rows + near_duplicates + self.some(rows, 0.1)

    def sources(self):
        web_codes = [*CODES, *DELETED_CODES[:2], "p-3", "P-4 ", " p-5"]
        return {
            "erp_item": [
                {
                    **self.pad_values(self.row(schemas.ERP_ITEM)),
                    "item_code": padded_code,
                }
                for code in CODES
                for padded_code in self.paddings(code)
            ],
            "erp_item_vendor": [
                self.row(
                    schemas.ERP_ITEM_VENDOR, item_code=padded_code, vendor_no=vendor
                )
                for code in CODES + DELETED_CODES[:2]
                for padded_code in self.paddings(code)
                for vendor in self.some([*VENDORS, "001 "], 0.9)
            ],
            "erp_item_warehouse": [
                self.row(
                    schemas.ERP_ITEM_WAREHOUSE,
                    item_code=padded_code,
                    warehouse_code=warehouse,
                )
                for code in CODES + DELETED_CODES[:2]
                for padded_code in self.paddings(code)
                for warehouse in self.some(["000"], 0.85)
                + self.some(["000 ", "0", "0001"], 0.2)
            ],
            "erp_product_line": [
                self.row(schemas.ERP_PRODUCT_LINE, product_line=line)
                for line in [*PRODUCT_LINES[:-1], "AAA "]
            ],
            "web_general": self.web_rows(schemas.WEB_GENERAL, web_codes),
            "web_product_info": self.web_rows(schemas.WEB_PRODUCT_INFO, web_codes),
            "web_google": self.web_rows(schemas.WEB_GOOGLE, web_codes),
            "web_product_line": self.web_rows(schemas.WEB_PRODUCT_LINE, PRODUCT_LINES),
        }

    def yesterday(self, current_snapshot):
        choices = ["same", "same", "edited", "new", "renamed"]
        change_types = {code: self.one_of(choices, 0) for code in CODES}
        rows = [
            self.row(schemas.SNAPSHOT, item_code=code) for code in DELETED_CODES[:4]
        ]
        for row in sorted(current_snapshot, key=repr):
            change_type = change_types[row["item_code"]]
            if change_type == "same":
                rows.append(row)
            elif change_type == "edited":
                fields = self.some(
                    schemas.SNAPSHOT.fields[1:], self.random.choice([0.02, 0.4])
                )
                rows.append(row | {field.name: self.value(field) for field in fields})
            elif change_type == "renamed":
                prefixes = ["WAS-", *self.some(["TOO-"], 0.3)]
                rows.extend(
                    row | {"item_code": prefix + row["item_code"]}
                    for prefix in prefixes
                )
        return rows

    def archive(self, base_snapshot, alt_snapshot):
        """Generate nightly snapshots in which each product comes from either input or is absent."""
        rows = []
        for day in (1, 3, 4, 5, 9, 12):
            snapshot_by_code = {
                code: self.one_of([base_snapshot] * 20 + [alt_snapshot]) or []
                for code in CODES
            }
            null_columns = {"title70": None, "keywords": None} if day == 4 else {}
            overrides = {"snapshot_date": date(2025, 3, day), **null_columns}
            rows += [
                r | overrides
                for code in CODES
                for r in snapshot_by_code[code]
                if r["item_code"] == code
            ]
        return self.random.sample(rows, len(rows))

    def catalog_product(self, code):
        values = [
            {
                "code": self.one_of([attribute.code] * 8 + ["Unmapped"], 0.03),
                "data": self.one_of(
                    CATALOG_AMOUNTS if attribute.unit else [*TEXTS, "true"]
                ),
                "unit": self.one_of([attribute.unit] * 8 + ["GRAM"], 0.05),
            }
            for attribute in self.random.choices(ATTRIBUTES, k=60)
        ]
        associations = {
            name: self.one_of(
                [self.random.choices([*CODES[:9], *DELETED_CODES, None, "?"], k=3), []]
            )
            for name in ("related", "accessory", "main_unit")
        }
        return {
            "identifier": code,
            "enabled": self.random.random() < 0.7,
            "attribute_values": self.one_of([[*values, None]]),
            "associations": self.one_of([associations]),
        }

    def response(self, index):
        base_time = datetime(2025, 3, 8, 23, 30) + timedelta(
            hours=self.random.choice([0, 3, 24, 200])
        )
        offset = timedelta(minutes=5 * self.random.randrange(24))
        return {
            "response_id": index * 7919 % 10007,
            "run_id": self.random.randrange(1, 6),
            "phase": self.one_of(
                ["values", "associations"] * 8 + ["Values", "", "a/b "], 0
            ),
            "request_id": self.random.randrange(12),
            "identifier": self.one_of(
                ["P-1"] * 12 + CODES[55:] + DELETED_CODES[:1], 0.05
            ),
            "status_code": self.one_of(
                [204, 204, 204, 200, 299, 199, 300, 422, 422, 502, 503]
            ),
            "message": self.one_of(TEXTS),
            "errors_json": self.one_of(ERROR_LISTS),
            "received_at": base_time
            + offset
            + timedelta(microseconds=self.one_of([0, 0, 1], 0)),
        }

    def receipt(self, receipt_id):
        return self.row(
            schemas.TICKET_RECEIPT,
            receipt_id=receipt_id,
            run_id=self.random.randrange(2, 8),
            kind=self.one_of(
                ["validation", "values_transport", "associations_transport", "x"], 0
            ),
            body=self.one_of(RECEIPT_BODIES + RECEIPT_BODIES[:2] * 2, 0.05),
            received_at=datetime(2025, 3, 9, self.random.randrange(2)),
        )


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name in schemas.TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = generator.sources()
    with duckdb.connect() as conn:
        for name, rows in tables.items():
            conn.register(name, _to_arrow_table(name, rows))
        current_snapshot = (
            conn.sql(f"{WITH_PRODUCTS} FROM today").to_arrow_table().to_pylist()
        )
    responses = [generator.response(i) for i in range(500)]
    receipts = [generator.receipt(i) for i in range(50)]
    previous_snapshot = generator.yesterday(current_snapshot)
    return tables | {
        "last_snapshot": previous_snapshot,
        "pim_product": [
            generator.catalog_product(c)
            for c in generator.some(CODES, 0.5) + DELETED_CODES[2:]
        ],
        "pim_response": responses + generator.some(responses, 0.2),
        "ticket_receipt": receipts + generator.some(receipts, 0.2),
        "snapshot_archive": generator.archive(
            sorted(current_snapshot, key=repr), previous_snapshot
        ),
    }
