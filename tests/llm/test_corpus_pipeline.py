from collections import Counter

import corpus_pipeline
from nightshelf.llm.pieces import decode_pieces
from nightshelf.llm.plans import PIECE_MODEL, get_tokenizer_path
from nightshelf.storage.scratch import materialize
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset, collect_dict, create_df


def write_corpus_tables(spark, output_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    # The toxic word and the email address are synthetic test data.
    words = {
        n: generate_words(n, 60) + ["grumblesnort"] * 3 * (n % 5 == 0)
        for n in range(100, 300)
    }
    words[301] = words[101] + ["more"]
    words[302] = generate_words(302, 30) + generate_words(999, 40)[10:22]
    words[303] = ["Write", "to", "someone@example.org", "today."]
    rows = [(n, " ".join(text)) for n, text in words.items()] + make_edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(100, 250)]
    docs_df = write_corpus_tables(
        spark, tmp_path, rows, labels, [(1, " ".join(generate_words(999, 40)))]
    )

    removed_ids_by_stage = (range(100, 300, 5), [301, 7], [302], [])
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        assert collect_multiset(docs_df, "doc_id") == collect_multiset(
            output_df, "doc_id"
        ) + Counter((n,) for n in removed_ids)
        docs_df = output_df
    assert collect_dict(docs_df.filter("doc_id = 303"), "text", "n_chars") == {
        "Write to [EMAIL] today.": 23
    }

    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    decoded_df = decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
    assert collect_multiset(decoded_df, "doc_id", "text") == collect_multiset(
        docs_df.selectExpr("doc_id", "coalesce(text, '')")
    )


def test_handles_empty_tables_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    write_corpus_tables(spark, tmp_path, [], [], [])
    dirs = (str(tmp_path), str(tmp_path / "work"))
    assert corpus_pipeline.run(spark, *dirs).collect() == []
    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert "ids" in corpus_pipeline.run(spark, *dirs).columns


def test_stage_reruns_after_any_upstream_change(spark, tmp_path, monkeypatch):
    executed_stages = []

    def track_stage(name, stage):
        return name, lambda *args: executed_stages.append(name) or stage(*args)

    def run_pipeline(corpus):
        executed_stages.clear()
        result_df = corpus_pipeline.run(
            spark, str(tmp_path / corpus), str(tmp_path / "work")
        )
        return sorted(row.doc_id for row in result_df.collect()), len(executed_stages)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [track_stage(*s) for s in corpus_pipeline.STAGES]
    )
    for corpus, ids in (("first", [1, 2]), ("second", [3])):
        rows = [(n, " ".join(generate_words(n, 30))) for n in ids]
        write_corpus_tables(spark, tmp_path / corpus, rows, [(n, 0) for n in ids], [])
    assert [run_pipeline("first"), run_pipeline("second"), run_pipeline("first")] == [
        ([1, 2], 5),
        ([3], 5),
        ([1, 2], 0),
    ]

    leaked_items_df = create_df(
        spark, "item_id long, text string", [(1, " ".join(generate_words(2, 12)))]
    )
    leaked_items_df.write.mode("append").parquet(
        str(tmp_path / "first/benchmark.parquet")
    )
    assert run_pipeline("first") == ([1], 3)


def test_masking_does_not_require_metadata_columns(spark):
    # The email address is synthetic test data.
    docs_df = create_df(spark, "doc_id long, text string", [(1, "a@example.org")])
    assert corpus_pipeline.mask_private_spans(spark, docs_df, "").collect() == [
        (1, "[EMAIL]")
    ]
