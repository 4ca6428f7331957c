"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

A state holds the bytes whose tokenization still depends on later input. A transition consumes one
byte and emits the number of tokens it finalizes. Each state combines three state machines: special
token matching, word boundary detection and BPE merging.

The full transducer is finite but far too large to enumerate, so transitions are compiled lazily on
first use and then cached.
"""

import json
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import combinations
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from nightshelf.llm.merges import MemoizedFunction, merged

START = 0
# Sentinel that finalizes all pending tokens and resets to `START`. UTF-8 never uses this byte.
END_OF_TEXT = b"\xff"

# Suffixes that the byte-level pre-tokenizer regex treats as separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Character class of the current word; `_NONE` between words.
_NONE, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_COUNT_BITS = 24

# The current word's character class, its unfinalized bytes, pending bytes not yet assigned to a
# word, and a partially matched special token.
State = tuple[int, bytes, bytes, bytes]


class CountingTransducer:
    """Token counter for the BPE tokenizer defined by the ordered merges and special tokens."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[bytes]
    ) -> None:
        if any(a in b or b in a for a, b in combinations(special_tokens, 2)):
            raise ValueError("a special token must not contain another")
        self._definition = (merges, special_tokens)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._growing = _proper_prefixes([left + right for left, right in merges])
        self._specials = set(special_tokens)
        self._special_beginnings = _proper_prefixes(special_tokens)
        self._contraction_beginnings = _proper_prefixes(CONTRACTIONS)
        self._cuts = lru_cache(1 << 17)(self._merge)
        self._transitions = MemoizedFunction(self._compile)
        self._forget()

    def __reduce__(self) -> tuple:
        return CountingTransducer, self._definition

    @classmethod
    def from_file(cls, path: str) -> "CountingTransducer":
        """Load a `tokenizers` JSON file that defines a byte-level BPE without normalization."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or tokenizer["normalizer"]
            or any(map(model.get, unsupported_options))
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file encodes non-printable and whitespace bytes as consecutive code points from 256.
        non_printable = (
            byte for byte in range(256) if unicodedata.category(chr(byte))[0] in "CZ"
        )
        byte_decoder = dict(enumerate(non_printable, 256))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            tuple(part.translate(byte_decoder).encode("latin-1") for part in p)
            for p in pairs
        ]
        return cls(merges, [token["content"].encode() for token in added_tokens])

    def trim(self, max_transitions: int) -> None:
        """Clear the cache if it exceeds `max_transitions`, invalidating existing state IDs."""
        if len(self._transitions) > max_transitions:
            self._forget()

    def _forget(self) -> None:
        self._states: list[State] = [(_NONE, b"", b"", b"")]
        self._numbers = {self._states[START]: START}
        self._transitions.clear()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its own initial state; return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._transitions(states << 8 | symbols)
            states = transitions >> _COUNT_BITS
            counts += transitions & ((1 << _COUNT_BITS) - 1)
        return states, counts

    def _compile(self, key: int) -> int:
        """Map a packed (state ID, byte) key to a packed (next state ID, token count) value."""
        state, emitted = self._read(self._states[key >> 8], bytes([key & 0xFF]))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << _COUNT_BITS | emitted

    def _read(self, state: State, byte: bytes) -> tuple[State, int]:
        """Consume one byte, buffering partial special tokens. A full match ends the word."""
        word_class, word, pending, special_prefix = state
        if byte == END_OF_TEXT:
            return self._states[START], self._finish(
                word_class, word, pending + special_prefix
            )
        special_prefix += byte
        while special_prefix and special_prefix not in self._special_beginnings:
            if special_prefix in self._specials:
                return self._states[START], self._finish(word_class, word, pending) + 1
            pending = pending + special_prefix[:1]
            special_prefix = special_prefix[1:]
        word_class, word, pending, emitted = self._split(
            word_class, word, pending, at_end=False
        )
        word, finalized = self._settle(word)
        return (word_class, word, pending, special_prefix), emitted + finalized

    def _finish(self, word_class: int, word: bytes, pending: bytes) -> int:
        _, word, _, emitted = self._split(word_class, word, pending, at_end=True)
        return emitted + self._count(word)

    def _split(
        self, word_class: int, word: bytes, pending: bytes, at_end: bool
    ) -> tuple[int, bytes, bytes, int]:
        """Pre-tokenize until more lookahead is needed, counting the tokens of completed words.

        A word is a contraction, a run of one character class after an optional space, or a run of
        whitespace. If non-whitespace follows that run, its last character starts the next word.
        """
        emitted = 0
        while character := _first_character(pending, at_end):
            char_class = _get_character_class(character)
            extends_word = char_class == word_class
            if char_class == _SPACE:
                next_char = _first_character(pending[len(character) :], at_end)
                if not next_char and not at_end:
                    break
                if next_char and _get_character_class(next_char) != _SPACE:
                    extends_word = False
                    char_class = (
                        _get_character_class(next_char) if character == b" " else _NONE
                    )
            elif character == b"'" and not extends_word:
                if pending in self._contraction_beginnings and not at_end:
                    break
                for contraction in filter(pending.startswith, CONTRACTIONS):
                    character, char_class = contraction, _NONE
            if not extends_word:
                emitted, word = emitted + self._count(word), b""
            word_class = char_class
            word = word + character
            pending = pending[len(character) :]
        if character and not extends_word:
            return _NONE, b"", pending, emitted + self._count(word)
        return word_class, word, pending, emitted

    def _settle(self, word: bytes) -> tuple[bytes, int]:
        """Strip and count the leading tokens of a partial word that later input cannot change.

        Any continuation has a token boundary at the word's current end or at the start of a
        possible longer token, and the bytes before a boundary are merged independently. A boundary
        common to all of these prefixes is therefore final.
        """
        boundaries = common_boundaries = self._cuts(word)
        for start in range(len(word)):
            if word[start:] in self._growing:
                common_boundaries &= self._cuts(word[:start])
        finalized_end = common_boundaries.bit_length() - 1
        return (
            word[finalized_end:],
            (boundaries & ((1 << finalized_end) - 1)).bit_count(),
        )

    def _count(self, word: bytes) -> int:
        return self._cuts(word).bit_count() - 1

    def _merge(self, word: bytes) -> int:
        """Return a bitmask of the word's token boundary offsets, including both ends."""
        parts = [word[i : i + 1] for i in range(len(word))]
        boundaries = 1
        for part in reversed(merged(parts, lambda *pair: self._ranks.get(pair, inf))):
            boundaries = boundaries << len(part) | 1
        return boundaries


def _proper_prefixes(words: Sequence[bytes]) -> set[bytes]:
    return {word[:size] for word in words for size in range(1, len(word))}


def _first_character(content: bytes, at_end: bool) -> bytes:
    """Return the first UTF-8 character, or empty bytes if more input is needed to complete it."""
    size = (
        1
        if content < b"\xc0"
        else 2 if content < b"\xe0" else 3 if content < b"\xf0" else 4
    )
    return content[:size] if at_end or len(content) >= size else b""


@lru_cache(1 << 16)
def _get_character_class(character: bytes) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if (
            len(
                pre_tokenizer.pre_tokenize_str(
                    probe + character.decode(errors="replace")
                )
            )
            == 1
        ):
            return char_class
    return _SPACE
