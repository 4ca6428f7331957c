"""Exact token counts from a data-parallel counting transducer, without materializing tokens.

Texts are concatenated and split into chunks, which are processed in lockstep, one byte per step. A
chunk's entry state is not known in advance, so its result is a map from entry states to an exit
state and a count. Maps compose associatively, and a parallel prefix scan resolves each chunk's
actual entry state (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightshelf.llm.tasks import offsets, apply_text_udf
from nightshelf.llm.transducer import END_OF_TEXT, START, CountingTransducer

CHUNK_BYTES = 128
WINDOW_BYTES = 1 << 21
# A compiled transition takes about 170 bytes in each Python worker.
MAX_TRANSITIONS = 1_000_000

_HEADS_PER_CHUNK = 8


def add_token_counts(
    df: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    output: str = "n_tokens",
    max_transitions: int = MAX_TRANSITIONS,
) -> DataFrame:
    """Add a column with the byte-level BPE token count of each full text.

    BOS and EOS tokens are not added, and a special token inside a text counts as one token. Null or
    empty texts count as zero. Texts of any length are processed in windows of `WINDOW_BYTES`, and
    `max_transitions` trades memory for speed; neither affects the counts. No shuffle is needed. All
    rows are preserved, including duplicates; an existing `output` column is overwritten.
    """
    spark = df.sparkSession
    # Workers cache broadcast values across tasks, so compiled transitions are reused.
    transducer_bc = spark.sparkContext.broadcast(
        CountingTransducer.from_file(tokenizer_path)
    )

    def count_batch(texts: list[bytes]) -> pa.Array:
        transducer_bc.value.trim(max_transitions)
        return pa.array(count_tokens(transducer_bc.value, texts))

    return df.withColumn(
        output, apply_text_udf(spark, count_batch, "long", text, WINDOW_BYTES)
    )


def count_tokens(
    transducer: CountingTransducer,
    texts: list[bytes],
    chunk_bytes: int = CHUNK_BYTES,
    window_bytes: int = WINDOW_BYTES,
) -> np.ndarray:
    """Count the tokens in each text. Texts are padded to chunk boundaries with `END_OF_TEXT`."""
    chunk_offsets = offsets([len(text) // chunk_bytes + 1 for text in texts])
    padded = (
        text + END_OF_TEXT * (chunk_bytes - len(text) % chunk_bytes) for text in texts
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, chunk_bytes)
    totals = np.zeros(len(chunks) + 1, np.int64)
    state, step = START, window_bytes // chunk_bytes
    for start in range(0, len(chunks), step):
        state_maps = _StateMaps(transducer, chunks[start : start + step], state)
        exits, counts = prefix_scan(state_maps.exits, state_maps.counts)
        totals[start + 1 : start + step + 1] = totals[start] + counts[:, 0]
        state = state_maps.entries[-1, exits[-1, 0]]
    return np.diff(totals[chunk_offsets])


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose each row's map with all preceding maps, in linear work and logarithmic depth.

    `exits` maps each column to a column of the next row, and `counts` holds that step's count.
    """
    if len(exits) == 1:
        return exits, counts

    def compose(first: slice, second: slice) -> tuple[np.ndarray, np.ndarray]:
        gathered = (
            np.take_along_axis(arr[second], exits[first], 1) for arr in (exits, counts)
        )
        return next(gathered), counts[first] + next(gathered)

    odd, even_from_two = np.s_[1::2], np.s_[2::2]
    exits, counts = exits.copy(), counts.copy()
    exits[odd], counts[odd] = prefix_scan(*compose(np.s_[:-1:2], odd))
    exits[even_from_two], counts[even_from_two] = compose(np.s_[1:-1:2], even_from_two)
    return exits, counts


class _StateMaps:
    """Per-chunk state maps, restricted to the possible exit states of the previous chunk.

    `entries[chunk, column]` is an entry state, or -1 if unused. From that state the chunk emits
    `counts[chunk, column]` tokens and exits in the next row's state at `exits[chunk, column]`.

    All chunks are first run from `START`, then from each new exit state of their predecessors until
    a fixed point is reached. Runs converge at word boundaries, so prose needs two columns. A long
    repeating pattern needs one column per phase.
    """

    def __init__(
        self, transducer: CountingTransducer, chunks: np.ndarray, first: int
    ) -> None:
        self.entries = np.full((len(chunks) + 1, 1), START)
        self.entries[0] = first
        self.exits, self.counts = np.zeros((2, len(chunks), 1), np.int64)
        heads, tails = np.hsplit(chunks, [chunks.shape[1] // _HEADS_PER_CHUNK])
        # Runs usually converge by the end of a chunk's head, so cache each tail's last result.
        tail_entries, tail_exits, tail_counts = np.full((3, len(chunks)), -1)
        rows = np.arange(len(chunks))
        columns = np.zeros(len(chunks), np.int64)
        while len(rows):
            states, counts = transducer.run(self.entries[rows, columns], heads[rows])
            stale_rows = rows[states != tail_entries[rows]]
            tail_entries[rows] = states
            tail_results = transducer.run(tail_entries[stale_rows], tails[stale_rows])
            tail_exits[stale_rows], tail_counts[stale_rows] = tail_results
            exits, is_new = self._enter(rows + 1, tail_exits[rows])
            self.exits[rows, columns] = exits
            self.counts[rows, columns] = counts + tail_counts[rows]
            is_pending = is_new & (rows + 1 < len(chunks))
            rows = rows[is_pending] + 1
            columns = exits[is_pending]

    def _enter(
        self, rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert each state in its row; return its column and whether it is new."""
        matches = self.entries[rows] == states[:, None]
        is_new = ~matches.any(axis=1)
        columns = np.where(
            is_new, (self.entries[rows] >= 0).sum(axis=1), matches.argmax(axis=1)
        )
        if columns.max() == self.entries.shape[1]:
            padding = ((0, 0), (0, 1))
            self.entries = np.pad(self.entries, padding, constant_values=-1)
            self.exits, self.counts = np.pad(self.exits, padding), np.pad(
                self.counts, padding
            )
        self.entries[rows, columns] = states
        return columns, is_new
