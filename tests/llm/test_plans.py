import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightshelf.llm import plans, plans_sql
from nightshelf.llm.__main__ import main
from tests.support import assert_matches_sql, collect_multiset


def read_column_by_id(tables_dir, table, column):
    columns = pq.read_table(f"{tables_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_documents",
        "archive_round_trip",
        "benchmark_overlap",
        "url_verdicts",
        "language_collocations",
    ],
)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    sql = getattr(plans_sql, f"{name.upper()}_SQL")
    # The reference SQL omits near matches; the search tests check those against brute force.
    result_df = getattr(plans, name)(spark, sample_dir).drop("n_near")
    assert_matches_sql(result_df, sql, sample_dir)


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_path(plans.BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        num_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected[doc_id, len(text.encode()), num_tokens, num_tokens > 512] += 1
    assert collect_multiset(plans.document_token_counts(spark, sample_dir)) == expected


def test_pieces_match_sentencepiece_and_round_trip(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=plans.get_tokenizer_path(plans.PIECE_MODEL)
    )
    texts = read_column_by_id(sample_dir, "documents", "text")
    rows = plans.document_pieces(spark, sample_dir).toArrow().to_pylist()
    actual = {row["doc_id"]: (row["ids"], row["round_trip"]) for row in rows}
    assert actual == {
        doc_id: (processor.encode(text), True) for doc_id, text in texts.items()
    }


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    pdf = plans.document_shards(spark, sample_dir).toPandas()
    expected = {
        doc_id: (len(t.encode()) + 16, zlib.crc32(t.encode()))
        for doc_id, t in texts.items()
    }
    assert dict(zip(pdf.doc_id, zip(pdf["size"], pdf.text_crc32))) == expected
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40))
    assert sizes.max() < 1.02 * sizes.min()
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in pdf.groupby("shard")
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    labels = read_column_by_id(tables_dir, "labels", "toxic")
    rows = plans.toxicity_scores(spark, tables_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_cli_writes_plan_output(spark, sample_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--tables",
            sample_dir,
            "--output",
            str(tmp_path / "digests"),
        ]
    )
    assert pq.read_table(tmp_path / "digests").shape == (1_000, 2)


def test_cleaning_plans_only_remove_content(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    texts = read_column_by_id(tables_dir, "documents", "text")
    trimmed = dict(plans.documents_without_loops(spark, tables_dir).collect())
    assert trimmed.keys() == texts.keys()
    assert all(
        Counter(trimmed[doc_id].split()) <= Counter(texts[doc_id].split())
        for doc_id in texts
    )
    deduplicated = dict(
        plans.simhash_distinct_documents(spark, tables_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert deduplicated.items() < texts.items()
    assert len(set(deduplicated.values())) == len(deduplicated) > len(texts) / 2
