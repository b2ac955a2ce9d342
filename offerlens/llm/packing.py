"""Token ids of documents, packed into rows of equal length for training.

Documents are encoded, closed with an end token, and cut where they exceed a row. The pieces
are packed longest first, each into the row that it fills best; a segment tree over the free
capacities finds that row. Nothing is dropped, and ``unpack`` gives every document back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from offerlens.llm.storage import read_table
from offerlens.llm.token_counts import SPLIT

ROW_TOKENS = 2_048
#: Tokens packed together; a task holds no more than these and one document.
GROUP_TOKENS = 4_000_000

LONG_SPACE = 100_000
LONG_SPACES = regex.compile(r"\p{White_Space}{%d,}" % LONG_SPACE)

PACKED = (
    "tokens binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class Capacities:
    """Rows by free capacity, with a segment tree to find the least capacity that suffices."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, count: int) -> None:
        node = capacity + self.size
        while node:
            self.counts[node] += count
            node //= 2

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove the row with the smallest capacity of at least ``least``; return it and its capacity."""
        node = least + self.size
        while not self.counts[node]:
            while node % 2:  # nothing to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Which pieces share a row: longest first, each in the fullest row that still has room."""
    rows: list[list[int]] = []
    free = Capacities(capacity)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, room = free.take(sizes[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(row, room - sizes[piece])
    return rows


@lru_cache(maxsize=2)
def encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded(encoder: tiktoken.Encoding, text: str) -> Iterator[int]:
    """The token ids of a text.

    The encoder fails on very long white space. A run of it is one piece, but for its last character,
    which goes with what follows; so such runs are encoded by themselves.
    """
    start = 0
    if len(text) >= LONG_SPACE:
        for run in LONG_SPACES.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield from encoder.encode_ordinary(text[start : run.start()])
            yield from encoder._encode_single_piece(text[run.start() : end])
            start = end
    yield from encoder.encode_ordinary(text[start:])


def pack_tokens(docs: DataFrame, ranks: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of at most ``row_tokens`` tokens; the columns are those of ``PACKED``.

    ``ranks`` is the path of a ``.tiktoken`` file that the driver can read; the first free id ends
    a document. ``tokens`` holds little-endian ids, of 16 bits if the vocabulary allows it and else
    of 32, padded with the end token. ``segment_ends`` are the cumulative lengths of the pieces,
    starting with 0; ``position_resets`` are the places where a document begins, and so positions
    count from 0 again; ``doc_offsets`` say at which token of its document a piece begins. A null
    or empty text is its end token alone. Control strings inside texts are ordinary text.
    """
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(content.value)
        end = encoder.n_vocab
        kind = np.uint16 if end < 1 << 16 else np.uint32

        def rows(pieces: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
            columns: list[list] = [[] for _ in range(6)]
            for members in best_fit([len(piece[2]) for piece in pieces], row_tokens):
                chosen = [pieces[i] for i in members]
                ends = np.cumsum([0, *(len(ids) for _, _, ids in chosen)])
                ids = np.full(row_tokens, end, kind)
                ids[: ends[-1]] = np.concatenate([ids for _, _, ids in chosen])
                resets = [start for start, (_, offset, _) in zip(ends, chosen) if not offset]
                row = (ids.tobytes(), ends[-1], ends, resets, [x[0] for x in chosen], [x[1] for x in chosen])
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
            kinds = (pa.binary(), pa.int32(), ints, ints, longs, longs)
            names = [field.split(" ")[0] for field in PACKED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(columns, kinds, strict=True)], names)

        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoded(encoder, text.as_py() or ""), end], kind)
                for start in range(0, len(ids), row_tokens):
                    pieces.append((doc_id.as_py(), start, ids[start : start + row_tokens]))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield rows(pieces)
                    pieces, held = [], 0
        if pieces:
            yield rows(pieces)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def pack_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids.

    Without a path, the vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_tokens(read_table(spark, tables_dir, "documents"), ranks)
