import gzip
import hashlib
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from nightshelf.llm import plans, warc
from nightshelf.llm.warc import DAMAGED, records_to_pages, read_archives, write_archives
from tests.support import collect_multiset, create_df

PAGE_SCHEMA = "page_id long, url string, html string, digest string, key string"


def record(block, record_type=b"resource"):
    header = b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d" % (
        record_type,
        len(block),
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(spark, base_dir, rows, **options):
    write_archives(create_df(spark, PAGE_SCHEMA, rows), str(base_dir / "my archives"))
    return records_to_pages(
        read_archives(spark, str(base_dir / "my archives"), **options)
    )


def test_duplicate_100_byte_payloads_become_revisits_of_min_id(
    spark, tmp_path, only_shuffles
):
    large, small = "é" * 50, "x" * 99
    rows = [(n, "u", large) for n in (5, 3, 9, None, 3)] + [
        (1, "u", small),
        (2, "u", small),
    ]
    pages_df = round_trip(spark, tmp_path, rows)
    assert collect_multiset(
        pages_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == Counter(
        [(n, "revisit", 3, 100) for n in (5, 9, None)]
        + [(3, "response", None, 100)] * 2
        + [(n, "response", None, 99) for n in (1, 2)]
    )
    revisits = collect_multiset(
        pages_df.filter("record_type = 'revisit'"), "payload_digest", "payload"
    )
    assert revisits == {(hashlib.sha256(large.encode()).hexdigest(), None): 3}


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    nested = record(b"inner").decode() * 3
    texts = [
        None,
        "",
        "\r\n\r\n",
        "\ufeff\0😀",
        nested,
        "WARC/1.1\r\n" * 999,
        "long " * 400_000,
    ]
    rows = [
        (n, None if n % 2 else "a\r\n\r\nWARC/1.1\r\nb", text)
        for n, text in enumerate(texts)
    ]
    pages_df = round_trip(
        spark, tmp_path, [*rows, (None, None, None)], split_bytes=300_000
    )
    payloads = [
        *((n, (text or "").encode()) for n, text in enumerate(texts)),
        (None, b""),
    ]
    assert collect_multiset(pages_df, "page_id", "payload") == Counter(payloads)
    assert set(collect_multiset(pages_df, "url")) == {
        ("",),
        ("a%0D%0A%0D%0AWARC/1.1%0D%0Ab",),
    }


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_records_inside_payloads_are_rejected(spark, tmp_path, name, split_bytes):
    def serialize(block):
        return (
            gzip.compress(record(block), 0) if name.endswith(".gz") else record(block)
        )

    # The third block's last forged record ends with its enclosing record, so it links into the offset chain.
    blocks = [
        b"first",
        serialize(b"forged") * 9,
        (serialize(b"forged") * 4)[:-4],
        b"",
        bytes(range(256)),
    ]
    records = [serialize(block) for block in blocks]
    (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = collect_multiset(
        read_archives(spark, str(tmp_path), split_bytes), "offset", "payload"
    )
    assert actual == Counter(zip(accumulate(map(len, records), initial=0), blocks))


def test_reports_corrupt_archives(spark, tmp_path):
    valid_record = record(b"x" * 100)
    # Simulate a truncated archive and one with garbage bytes between records.
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-20])
    (tmp_path / "stray.warc").write_bytes(valid_record + b"stray" + valid_record)
    actual = collect_multiset(
        read_archives(spark, str(tmp_path), 120), "offset", "record_type"
    )
    assert actual == {(0, "resource"): 2, (len(valid_record), DAMAGED): 2}


def test_only_listed_candidates_become_records(spark, tmp_path, monkeypatch):
    list_candidates = warc._list_candidates

    def drop_second_candidate(batches):
        for batch in list_candidates(batches):
            (split,) = batch.to_pylist()
            del split["candidates"][1]
            yield pa.RecordBatch.from_pylist([split], batch.schema)

    monkeypatch.setattr(warc, "_list_candidates", drop_second_candidate)
    (tmp_path / "small.warc").write_bytes(record(b"x") * 3)
    actual = collect_multiset(
        read_archives(spark, str(tmp_path)), "offset", "record_type"
    )
    assert actual == {(0, "resource"): 1, (len(record(b"x")), DAMAGED): 1}


def parse_sequentially(content):
    """Yield each record's header fields and payload in archive order."""
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([^:]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        yield fields, rest[:length].partition(b"\r\n\r\n")[2]
        content = rest[length + 4 :]


def test_plan_matches_sequential_parser(spark, tmp_path, monkeypatch):
    forged = record(b"forged").decode()
    rows = [(n, "u", f"{forged * (n % 4)}<p>{n % 5}") for n in range(60)]
    create_df(spark, PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(plans, "new_folder", lambda spark, label: str(tmp_path / label))
    pages_df = plans.archive_round_trip(spark, str(tmp_path)).drop("url")

    archives = (path.read_bytes() for path in tmp_path.glob("archives/part-*"))
    records = [parsed for content in archives for parsed in parse_sequentially(content)]
    records_by_id = {
        fields["WARC-Record-ID"]: (int(fields["Page-ID"]), body)
        for fields, body in records
    }
    expected = Counter()
    for fields, body in records:
        original_id, body = records_by_id.get(
            fields.get("WARC-Refers-To"), (None, body)
        )
        digest = hashlib.sha256(body).hexdigest()
        expected[
            int(fields["Page-ID"]), len(body), digest, fields["WARC-Type"], original_id
        ] += 1
    assert collect_multiset(pages_df) == expected
    assert collect_multiset(pages_df, "record_type") == {
        ("response",): 40,
        ("revisit",): 20,
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).collect() == []
