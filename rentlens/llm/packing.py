"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, pmod, substring, transform

from rentlens.llm.tasks import Batches, rows_to_batches, map_batches, sanitize_text
from rentlens.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from rentlens.sources.scratch import materialize_partitions

SEQUENCE_LENGTH = 2048
MAX_OPEN_SEQUENCES = 1024

_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
        "left_open": pa.int32(),
    }
)
# Sequence id layout, from high to low bits: partition id, this flag if repacked, serial number.
_REPACKED = 1 << 31


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenize texts in full and return one row per sequence of at most ``sequence_length`` tokens.

    Each row has a unique ``sequence_id``, ``n_tokens``, token ``ids`` as little-endian 32-bit
    integers, and its contiguous ``pieces``: ``doc_id``, ``piece`` index, ``start`` in the document,
    ``length``, and ``offset`` in the sequence. Only documents longer than a sequence are split,
    into full-length pieces and a remainder.

    Each partition is packed locally, sorted by id and text, so task retries produce the same
    sequences. Sequences still open at the end of a partition are exploded into pieces, shuffled
    and repacked, longest piece first, so small partitions don't waste space.

    Null and empty texts encode to just the end token, duplicate rows are each packed, and empty
    input gives no sequences. Null ids are preserved, and other columns are ignored regardless of
    name. Ties between equally full sequences go to the least recently updated one.
    """
    if min(sequence_length, open_sequences) < 1:
        raise ValueError(
            "The length of sequences and the number of open ones must be positive"
        )

    def pack(batches: Batches) -> Batches:
        pieces = _split_documents(vocabulary.encode(batches), sequence_length)
        return rows_to_batches(
            _pack_sequences(pieces, sequence_length, open_sequences, 0),
            _SEQUENCES_SCHEMA,
        )

    def repack(batches: Batches) -> Batches:
        pieces = (
            Piece(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        sequences = _pack_sequences(pieces, sequence_length, open_sequences, _REPACKED)
        return rows_to_batches(sequences, _SEQUENCES_SCHEMA)

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    packed = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack, _SEQUENCES_SCHEMA
    )
    closed, left_open = materialize_partitions(packed, "left_open", [0, 1])

    # Target about ``open_sequences`` sequences per partition so that few are closed early.
    n_partitions = max(1, math.ceil(left_open.count() / open_sequences))
    pieces = (
        explode_pieces(left_open)
        .repartitionById(n_partitions, pmod(F.hash("sequence_id"), n_partitions))
        .select("doc_id", "piece", "start", "length", "ids")
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "ids")
    )
    return closed.union(
        map_batches(pieces, repack, _SEQUENCES_SCHEMA).drop("left_open")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, in order, each with its slice of ``ids``."""

    def with_ids(piece: Column) -> Column:
        pos = piece["offset"] * TOKEN_DTYPE.itemsize + 1
        n_bytes = piece["length"] * TOKEN_DTYPE.itemsize
        return piece.withField(
            "ids", substring("ids", pos.cast("int"), n_bytes.cast("int"))
        )

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    return pieces.select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Assign each piece to the fullest open bin that fits it, and yield bins as they close.

    If no bin fits and ``max_open`` are open, the fullest is closed. Ties are broken in FIFO order.
    """
    bins = _OpenBins()
    for piece in pieces:
        if best_bin := bins.take_fullest(piece.length):
            free_space, contents = best_bin
        else:
            free_space, contents = capacity, []
            if bins.count == max_open:
                yield bins.take_fullest()[1]
        contents.append(piece)
        if free_space == piece.length:
            yield contents
        else:
            bins.put(free_space - piece.length, contents)
    while best_bin := bins.take_fullest():
        yield best_bin[1]


class _OpenBins:
    """Open bins indexed by free space. Bit ``n`` of the bitset is set if a bin has exactly ``n`` free."""

    def __init__(self) -> None:
        self.count = 0
        self._bitset = 0
        self._bins: dict[int, deque[list[Piece]]] = defaultdict(deque)

    def put(self, free_space: int, contents: list[Piece]) -> None:
        self._bins[free_space].append(contents)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_free_space: int = 0) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with at least ``min_free_space``, or return None if there is none."""
        candidates = self._bitset >> min_free_space
        if not candidates:
            return None
        free_space = min_free_space + (candidates & -candidates).bit_length() - 1
        contents = self._bins[free_space].popleft()
        if not self._bins[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return free_space, contents


def _split_documents(documents: Iterable[tuple], max_length: int) -> Iterator[Piece]:
    for doc_id, ids in documents:
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            tokens = ids[start : start + max_length]
            yield Piece(doc_id, piece_index, start, len(tokens), tokens.tobytes())


def _pack_sequences(
    pieces: Iterable[Piece], capacity: int, max_open: int, id_offset: int
) -> Iterator[tuple]:
    """Pack one partition, flagging sequences that are still open when the input is exhausted."""
    is_exhausted = 0

    def iter_pieces() -> Iterator[Piece]:
        nonlocal is_exhausted
        yield from pieces
        is_exhausted = 1

    first_id = (TaskContext.get().partitionId() << 32) + id_offset
    for sequence_id, contents in enumerate(
        pack_best_fit(iter_pieces(), capacity, max_open), first_id
    ):
        yield *_build_sequence_row(sequence_id, contents), is_exhausted


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    ids, placements = bytearray(), []
    for piece in pieces:
        offset = len(ids) // TOKEN_DTYPE.itemsize
        placements.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        ids += piece.ids
    return sequence_id, len(ids) // TOKEN_DTYPE.itemsize, bytes(ids), placements
