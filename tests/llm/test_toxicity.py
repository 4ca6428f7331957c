import numpy as np
import pytest
from pyspark.sql import functions as F

from nightshelf.llm import subwords
from nightshelf.llm.subwords import SubwordBags, SubwordModel, TrainingConfig
from nightshelf.llm.toxicity import (
    add_toxicity_scores,
    drop_toxic,
    train_toxicity_model,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset, create_df

LABEL_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 16)


def make_sentence(seed, *words):
    return " ".join([*generate_words(seed, 12), *words])


def labelled_corpus(spark):
    # "grumblesnort" is a made-up insult that marks the toxic examples.
    texts = [
        (n, make_sentence(n, "grumblesnort" if n % 5 == 0 else ""))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 450)]
    labels += [(None, 1), (3, None), (7, 0), (0, 0)]
    return documents(spark, texts + make_edge_case_rows()), create_df(
        spark, LABEL_SCHEMA, labels * 2
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*labelled_corpus(spark), training=SMALL_TRAINING_CONFIG)


def test_detects_unseen_misspellings(model):
    words = [
        "grumblesnort",
        "GRUMBLESNORTS",
        "grumblesn0rt",
        "grummblesnort",
        "harmless",
    ]
    scores = model.predict([make_sentence(999, word).encode() for word in words])[1]
    assert (scores >= 0.3).tolist() == [True, True, True, True, False]


def test_spread_is_transpose_of_average():
    bags = SubwordBags([b"a bb bb", b"", "Éléphant a".encode()], 64)
    rng = np.random.default_rng(1)
    per_bucket = rng.normal(size=64)
    per_text = rng.normal(size=3)
    assert bags.average(per_bucket) @ per_text == pytest.approx(
        per_bucket @ bags.spread(per_text)
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    df, labels_df = labelled_corpus(spark)
    options = {
        "examples_per_class": 40,
        "bytes_per_class": 3_000,
        "training": SMALL_TRAINING_CONFIG,
    }
    model_a, model_b = (
        train_toxicity_model(df.repartition(n), labels_df, **options) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_edge_case_scores_match_per_row_predictions(spark, model):
    df = documents(spark, make_edge_case_rows())
    scored_df = add_toxicity_scores(df.withColumn("score", F.lit("old")), model)
    assert collect_multiset(scored_df.drop("score")) == collect_multiset(df)
    for row in scored_df.collect():
        assert row.score == pytest.approx(
            model.predict([(row.text or "").encode()])[1, 0]
        )


def test_only_toxic_rows_are_dropped(spark, model):
    df = documents(
        spark, [*make_edge_case_rows(), (7, make_sentence(7, "grumblesnort"))]
    )
    assert collect_multiset(drop_toxic(df, model)) == collect_multiset(
        documents(spark, make_edge_case_rows())
    )


def test_empty_training_set_drops_no_rows(spark):
    empty_df = documents(spark, [])
    df = documents(spark, [(1, "any text"), (2, None)])
    untrained_model = train_toxicity_model(
        empty_df, create_df(spark, LABEL_SCHEMA, []), training=SMALL_TRAINING_CONFIG
    )
    assert drop_toxic(df, untrained_model).count() == 2
    assert drop_toxic(empty_df, untrained_model).collect() == []


def reference_probabilities(model, text):
    """Sum the subword embeddings, average over the words, and apply the output layer and softmax."""
    vector = np.zeros(len(model.embeddings))
    words = text.lower().split()
    for padded_word in (f"<{word}>" for word in words):
        for size in range(3, 8):
            for start in range(len(padded_word) - size + 1):
                ngram_hash = 0
                for character in padded_word[start : start + size]:
                    ngram_hash = (
                        (ngram_hash ^ ngram_hash >> 15 ^ ord(character))
                        * 0x9E3779B1
                        % 2**32
                    )
                vector += model.embeddings[
                    :, ngram_hash * model.embeddings.shape[1] >> 32
                ] / len(words)
    exp_logits = np.exp(model.output @ vector + model.bias)
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        "",
        "a",
        "É é é",
        "Grumblesnort",
        make_sentence(1, "grumblesnart"),
        make_sentence(100, "x x"),
    ]
    scored_df = add_toxicity_scores(documents(spark, list(enumerate(texts))), model)
    expected = [reference_probabilities(model, text)[1] for text in texts]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-3
    )


def test_cross_entropy_gradients_match_finite_differences(monkeypatch):
    texts = ["bad bad word", "fine word", "so bad", "all fine"]
    labels = np.array([1, 0, 1, 0])
    original_step = subwords._Adam.step
    recorded_steps = []

    def record_step(optimizer, gradient, *args, **kwargs):
        recorded_steps.append((optimizer._values.astype(float), gradient))
        original_step(optimizer, gradient, *args, **kwargs)

    monkeypatch.setattr(subwords._Adam, "step", record_step)
    subwords.fit(
        list(map(str.encode, texts)),
        labels,
        np.array([2, 2]),
        TrainingConfig(16, steps=2),
    )
    model = SubwordModel(*(params for params, _ in recorded_steps[-3:]))

    def compute_loss():
        return -np.mean(
            [
                np.log(reference_probabilities(model, t)[c])
                for t, c in zip(texts, labels)
            ]
        )

    for params, gradient in recorded_steps[-3:]:
        assert abs(gradient).max() > 1e-3
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
