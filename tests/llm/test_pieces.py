import struct
from base64 import b64encode
from functools import cache
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightshelf.llm import lattice
from nightshelf.llm.lattice import MERGE_PENALTY
from nightshelf.llm.pieces import (
    PieceModel,
    alternative_ids,
    decode_pieces,
    encode_pieces,
)
from nightshelf.llm.plans import PIECE_MODEL, get_tokenizer_path
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset, create_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(get_tokenizer_path(PIECE_MODEL))


@cache
def library(path=None):
    return SentencePieceProcessor(model_file=path or get_tokenizer_path(PIECE_MODEL))


def get_segmentations(encoding):
    """Return (score, ids) for the best path and each alternative."""
    segmentations = [(encoding["score"], encoding["ids"])]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["at"] : edit["at"] + edit["drop"]] = edit["ids"]
        segmentations.append((alternative["score"], ids))
    return segmentations


def enumerate_segmentations(model, text, end):
    """Return {ids: score} for every segmentation of `text[:end]` prefixed with a space."""
    if end < 0:
        return {(): 0}
    prefix, paths = " " + text[:end], {}
    last_bpe_ids = library().encode(text[:end])[-1:] or [model.matchable[b" "]]
    steps = [
        (n, [model.matchable.get(prefix[-n:].encode())])
        for n in range(1, len(prefix) + 1)
    ]
    byte_fallback = [(1, [model.byte_pieces[byte] for byte in prefix[-1].encode()])]
    for size, ids in [step for step in steps if step[1] != [None]] or byte_fallback:
        is_penalized = ids != last_bpe_ids and (size, ids) not in byte_fallback
        step_score = (
            sum(model.scores[piece] for piece in ids) - MERGE_PENALTY * is_penalized
        )
        prefix_paths = enumerate_segmentations(model, text, end - size)
        paths |= {
            (*path, *ids): score + step_score for path, score in prefix_paths.items()
        }
    return paths


def build_unigram_model(scores):
    """Build the protobuf for a synthetic unigram model with byte fallback and no normalization."""

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(
        [
            *pieces,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, b"\x18\x01\x20\x00"),
        ]
    )


@pytest.mark.parametrize("best_paths", [1, 3, 25])
def test_n_best_matches_brute_force(model, best_paths):
    texts = [
        "a",
        "in the end",
        "to be or a I",
        "x  \n🦩é",
        "aaaaaaaa",
        "on on on on",
        "   ",
        "▁",
    ]
    encodings = model.encode([text.encode() for text in texts], best_paths).to_pylist()
    for text, encoding in zip(texts, encodings):
        paths = enumerate_segmentations(model, text, len(text))
        actual = get_segmentations(encoding)
        assert [score for score, _ in actual] == sorted(paths.values(), reverse=True)[
            :best_paths
        ]
        assert all(paths.pop(tuple(ids)) == score for score, ids in actual)


def test_bpe_best_path_matches_sentencepiece(model):
    rng = Random(4)
    fragments = [
        *" \n\taeinrst1-=é梦🦩",
        " " * 9,
        "<s>",
        "-" * 11,
        " the",
        "tion",
        "aaaa",
    ]
    vocabulary = [piece.decode() for piece in model.matchable]
    texts = [
        "".join(rng.choices(source, k=rng.randrange(30)))
        for source in [fragments, vocabulary] * 1_000
    ]
    actual = model.encode([text.encode() for text in texts], 1).field("ids")
    assert actual.to_pylist() == library().encode(texts)


def test_long_runs_and_long_words_match_sentencepiece(model):
    runs = [
        unit * (100_003 // len(unit)) for unit in (" ", "-", "a", "ha", "═", "\n\t")
    ]
    texts = [*runs, b64encode(Random(1).randbytes(75_000)).decode()]
    encodings = model.encode([text.encode() for text in texts], 3).to_pylist()
    assert [encoding["ids"] for encoding in encodings] == library().encode(texts)
    for text, encoding in zip(texts, encodings):
        assert {library().decode(ids) for _, ids in get_segmentations(encoding)} == {
            text
        }


def test_paths_are_independent_of_short_cell_threshold(model, monkeypatch):
    rng = Random(6)
    fragments = [*" \naeinrst-é═梦🦩", " the", "tion"]
    texts = [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 2, 30]) for _ in range(9)
        ).encode()
        for _ in range(200)
    ] + [b"cut \xe2\x95 a\x90\x90"]
    encodings = []
    for threshold in (0, 10**6):
        monkeypatch.setattr(lattice, "_SHORT_CELL", threshold)
        encodings.append(model.encode(texts, 6).to_pylist())
    assert encodings[0] == encodings[1]


def test_unigram_n_best_matches_sentencepiece(tmp_path):
    rng = Random(3)
    texts = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
    vocabulary = sorted({"▁", *"abc", *texts, *(f"▁{text[:2]}" for text in texts)})
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model({text: -rng.uniform(2, 9) for text in vocabulary})
    )
    unigram_model = PieceModel.from_file(str(path))
    for text in ("abcab cba", "bacc ü acb", "ca  bbac"):
        actual = get_segmentations(unigram_model.encode([text.encode()], 5)[0].as_py())
        assert [ids for _, ids in actual] == library(str(path)).nbest_encode(
            text, nbest_size=5
        )


def test_sentencepiece_decodes_every_alternative(model):
    text = "  Tabs\tand\r\nlines, <s> 梦 🦩 ﬁn. "
    segmentations = get_segmentations(model.encode([text.encode()], 8)[0].as_py())
    assert [library().decode(ids) for _, ids in segmentations] == [text] * 8


def test_edge_case_rows_and_alternatives_round_trip(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    df = documents(spark, [*make_edge_case_rows(), (8, "a▁b"), (9, "a" * 5_000)])
    encoded_df = encode_pieces(df.withColumn("encoding", F.lit(0)), path)
    assert collect_multiset(encoded_df.drop("encoding")) == collect_multiset(df)
    edits = F.coalesce(F.get("encoding.alternatives.edits", 2), F.array())
    paths = F.array("encoding.ids", alternative_ids(F.col("encoding.ids"), edits))
    decoded_df = decode_pieces(
        encoded_df.withColumn("ids", F.explode(paths)), path, output="decoded"
    )
    checks_df = decoded_df.selectExpr(
        "decoded = coalesce(text, '') AND encoding.round_trip"
    )
    assert collect_multiset(checks_df) == {(True,): 2 * df.count()}


def test_decodes_nulls_control_pieces_and_invalid_utf8(spark, model):
    rows = [
        (None,),
        ([],),
        ([1, model.matchable[b" a"], None, 2],),
        ([model.byte_pieces[0xC3]],),
    ]
    decoded_df = decode_pieces(
        create_df(spark, "ids array<int>", rows), get_tokenizer_path(PIECE_MODEL)
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "a", "\ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(documents(spark, []), get_tokenizer_path(PIECE_MODEL)).collect()
        == []
    )
