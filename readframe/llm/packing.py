"""Packing of documents into token sequences of one length, by sum of squares.

Documents are encoded, each followed by an end token. Only those longer than a
sequence are cut. The pieces are dealt over shards, and each shard packs its own,
longest first: a piece goes into the open sequence that leaves the squared numbers
of open sequences per free space smallest, which keeps a mix of free spaces that
later pieces fill exactly. A sequence is opened only where none has room. A shard
holds so many tokens that its last, partly filled sequences don't count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from readframe.llm.byte_bpe import TextEncoder

MAX_TOKENS = 2048
SHARD_BYTES = 64 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Per piece of a document: where its tokens lie in the document and in a sequence.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids`` (its token ids, little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (place in the sequence; sequences have no gaps).
    A document longer than ``max_tokens`` is cut into full pieces after a first
    one that holds the rest. A null text counts as empty and gives its end token
    alone. Repeated rows and null ids are packed like any other. ``shard_bytes``
    is the text that one task packs.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    id_field = StructField(id_col, rows.schema[0].dataType)

    def encoded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = TextEncoder(tokenizer)
        seen: Counter = Counter()
        for batch in batches:
            ids = [np.append(encoder.ids(t or ""), np.uint32(end_id)) for t in batch.column(1).to_pylist()]
            # Two bytes hold every id of a vocabulary this small.
            packed = [(x.astype("<u2") if x.max() < 1 << 16 else x.astype("<u4")).tobytes() for x in ids]
            # Equal documents are numbered, so that many copies of one are dealt over all shards.
            copies = []
            for key in map(hash, zip(map(str, batch.column(0).to_pylist()), packed, strict=True)):
                copies.append(seen[key])
                seen[key] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(packed, pa.binary()), pa.array(copies, pa.int64())],
                names=[id_col, "n", "ids", "_copy"],
            )

    def packed(batches: Iterator) -> Iterator:
        return _packed_shard(batches, max_tokens, id_col)

    documents = rows.mapInArrow(encoded, StructType([id_field, StructField("n", LongType()), StructField("ids", BinaryType()), StructField("_copy", LongType())]))
    # The free space that a document needs: the length of its first, shorter piece.
    short = (F.col("n") - 1) % max_tokens + 1
    shards = documents.repartition(size // shard_bytes + 1, F.xxhash64(id_col, "ids", "_copy")).sortWithinPartitions(short.desc(), id_col, "ids")
    schema = StructType(
        [id_field, StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length")), StructField("ids", BinaryType())]
        + [StructField(c, LongType()) for c in ("sequence_id", "offset")]
    )
    return shards.mapInArrow(packed, schema)


def _packed_shard(batches: Iterator, max_tokens: int, id_col: str) -> Iterator:
    import pyarrow as pa
    from pyspark import TaskContext

    bins = OpenSequences(max_tokens)
    # The shard's number in the upper bits keeps sequence ids of all shards apart.
    first_id = TaskContext.get().partitionId() << 40
    for batch in batches:
        rows: list[tuple] = []
        source = []
        for i, (n, raw) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
            cuts = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                sequence, offset = bins.place(end - start)
                rows.append((piece, start, end - start, ids[start:end].tobytes(), first_id + sequence, offset))
                source.append(i)
        piece, start, length, ids, sequence, offset = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(source)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
            + [pa.array(ids, pa.binary()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            names=[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"],
        )


class OpenSequences:
    """Sequences with free space, by how much they have."""

    def __init__(self, size: int):
        self._size = size
        self._counts = np.zeros(size + 1, np.int64)
        self._by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        left = np.flatnonzero(self._counts[length:])
        if len(left):
            # What moving one sequence from its free space to a smaller one adds to the sum of squares.
            added = 2 * (np.where(left > 0, self._counts[left], 0) - self._counts[left + length]) + np.where(left > 0, 2, 1)
            rest = int(left[added.argmin()])
            space = rest + length
            self._counts[space] -= 1
            sequence = self._by_space[space].pop()
        else:
            space, rest, sequence = self._size, self._size - length, self._opened
            self._opened += 1
        if rest:
            self._counts[rest] += 1
            self._by_space[rest].append(sequence)
        return sequence, self._size - space
