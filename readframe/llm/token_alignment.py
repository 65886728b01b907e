"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes. They are merged by their end
offsets: where a token of either side ends at the same byte, a group of tokens ends on
both sides, and its last two tokens are linked. All documents of a batch are merged in
lockstep. One vector holds each document's place in both sequences; a step moves every
document on by a token, and finished documents are taken out. A long document is dealt
over several places of the vector, so that it doesn't outlast the others.

How often two token ids are linked in the whole corpus is then counted. Documents are
numbered in blocks, and a block gets the counts of the id pairs that occur in it, so
neither links nor all counts pass through one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from readframe.llm.batches import parts_by_size
from readframe.llm.byte_bpe import TextEncoder
from readframe.llm.pieces import BLANK, PieceEncoder

# Text that a task aligns at once; its tokens take some forty times as much memory.
PART_BYTES = 2 << 20
# So many tokens of one document are merged at one place of the vector.
STRETCH = 256
# Documents with so many distinct links in all form a block.
BLOCK_LINKS = 1 << 20


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how the tokens of a byte-level BPE file and of a sentencepiece model lie on its text.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``, ``links``
    and ``block``. ``groups`` has the token ids of both sides, ``a1,a2|b1;a3|b2``.
    ``links`` has each pair of linked ids, packed as ``a << 32 | b``, and ``times`` how
    often the document has it.

    The model puts a space before a text, so the other side gets one too. Special
    tokens' strings in a text are plain text. A text that is null or empty, or that
    either side doesn't give back byte for byte, has no tokens. Repeated rows and null
    ids give a row each; other columns are ignored.
    """
    with open(bpe_path, encoding="utf-8") as f:
        bpe = f.read()
    with open(piece_path, "rb") as f:
        pieces = f.read()

    def aligned(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        pair = TokenPair(bpe, pieces)
        # The task's number in the upper bits keeps blocks of all tasks apart.
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in parts_by_size(batch, 1, PART_BYTES):
                a, b, ends_a, ends_b = pair.tokens([t or "" for t in part.column(1).to_pylist()])
                doc, at_a, at_b = lockstep_cuts(ends_a, ends_b)
                links, times = distinct_links(len(a), doc, np.concatenate(a)[at_a], np.concatenate(b)[at_b])
                groups = pair.groups(a, b, doc, at_a, at_b)
                if held > BLOCK_LINKS:
                    block, held = block + 1, 0
                held += sum(map(len, links))
                offsets = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)]
                    + [pa.array(x, pa.int64()) for x in (list(map(len, a)), list(map(len, b)), np.bincount(doc, minlength=len(a)))]
                    + [pa.array(groups, pa.string())]
                    + [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (links, times)]
                    + [pa.array(np.full(len(a), block), pa.int64())],
                    names=[id_col, "n_a", "n_b", "n_groups", "groups", "links", "times", "block"],
                )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = StructType(
        [StructField(id_col, rows.schema[0].dataType), *(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups")), StructField("groups", StringType())]
        + [StructField("links", ArrayType(LongType())), StructField("times", ArrayType(IntegerType())), StructField("block", LongType())]
    )
    return rows.mapInArrow(aligned, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """The input's other columns, and what its ``links``, ``times`` and ``block`` amount to.

    ``n_links`` is the number of links, ``count_sum`` the sum of their corpus-wide
    counts, and ``n_best`` how many of them have the highest count that their second id
    has with any first one, ties included. The input is read several times.
    """
    others = [c for c in aligned.columns if c not in ("links", "times", "block")]
    out_schema = StructType([aligned.schema[c] for c in others] + [StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum")])

    def added(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            blocks = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            order = np.lexsort((links, blocks))
            links, blocks = links[order], blocks[order]
            first = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (blocks[1:] != blocks[:-1]))[: len(links)])
            sums = np.add.reduceat(times[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (blocks[first], links[first], sums)], names=["block", "link", "n"])

    def summed(documents, counts):
        import pyarrow as pa

        counts = counts.sort_by("link")
        known, total, best = (counts.column(c).to_numpy() for c in ("link", "total", "best"))
        column = documents.column("links").combine_chunks()
        links, times = column.flatten().to_numpy(), documents.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        place, edges = np.searchsorted(known, links), np.append(0, np.cumsum(column.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(times * x))[edges] for x in (1, best[place], total[place])]
        return pa.table([*(documents.column(c) for c in others), *(pa.array(np.diff(x)) for x in sums)], names=out_schema.names)

    per_block = aligned.select("block", "links", "times").mapInArrow(added, "block long, link long, n long").groupBy("block", "link").agg(F.sum("n").alias("n"))
    totals = per_block.groupBy("link").agg(F.sum("n").alias("total"))
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    rated = totals.join(highest, second == F.col("second")).select("link", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    needed = per_block.select("block", "link").join(rated, "link")
    return aligned.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(summed, out_schema)


class TokenPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, bpe: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = TextEncoder(bpe, special=False), PieceEncoder(pieces)
        model = SentencePieceProcessor(model_proto=pieces)
        self._bytes_a = self._a.token_bytes()
        self._bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(map(model.id_to_piece, range(len(model))))]
        self._sizes_a, self._sizes_b = (np.array([len(x) for x in table]) for table in (self._bytes_a, self._bytes_b))
        # Each id as text with the mark that follows it, within its group and at its end.
        a, b = ([f"{i}{mark}" for i in range(len(table)) for mark in marks] for table, marks in ((self._bytes_a, ",|"), (self._bytes_b, ",;")))
        self._names = [*a, *b]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], ...]:
        """Ids of both sides, and the bytes at which they end."""
        none = np.zeros(0, np.int64)
        all_a, all_b = [], []
        for text, b in zip(texts, self._b.ids(texts), strict=True):
            raw, a = f" {text}".encode(), self._a.ids(f" {text}").astype(np.int64)
            same = text and all(b"".join(map(table.__getitem__, ids.tolist())) == raw for table, ids in ((self._bytes_a, a), (self._bytes_b, b)))
            all_a.append(a if same else none)
            all_b.append(b.astype(np.int64) if same else none)
        return all_a, all_b, [np.cumsum(self._sizes_a[x]) for x in all_a], [np.cumsum(self._sizes_b[x]) for x in all_b]

    def groups(self, a: list[np.ndarray], b: list[np.ndarray], doc: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> list[str]:
        """Each document's groups as text; ``at_a`` and ``at_b`` are the last tokens of groups, counted over all documents."""
        names, place = [], []
        for ids, ends, first, own in ((np.concatenate(a), at_a, 0, 0), (np.concatenate(b), at_b, 2 * len(self._bytes_a), 1)):
            last = np.zeros(len(ids), np.int64)
            last[ends] = 1
            names.append(first + 2 * ids + last)
            # A group's tokens of the first side come before those of the second.
            place.append(2 * (np.cumsum(last) - last) + own)
        names = np.concatenate(names)[np.argsort(np.concatenate(place), kind="stable")].tolist()
        edges = np.cumsum([0, *(len(x) + len(y) for x, y in zip(a, b, strict=True))]).tolist()
        return ["".join(map(self._names.__getitem__, names[i:j]))[:-1] for i, j in zip(edges, edges[1:], strict=False)]


def lockstep_cuts(ends_a: list[np.ndarray], ends_b: list[np.ndarray], stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both sides end together: documents, and the tokens' places among all documents' tokens, in order."""
    a, b, to_a, to_b, owner = [], [], [], [], []
    before_a = before_b = 0
    for i, (x, y) in enumerate(zip(ends_a, ends_b, strict=True)):
        # A stretch has all tokens of both sides that end after its predecessor's last byte, up to its own.
        cuts = np.append(np.arange(stretch, len(x), stretch), len(x)) if len(x) else np.zeros(0, np.int64)
        other = np.searchsorted(y, x[cuts - 1], side="right")
        a.append(before_a + np.append(0, cuts)[:-1])
        b.append(before_b + np.append(0, other)[:-1])
        to_a.append(before_a + cuts)
        to_b.append(before_b + other)
        owner.append(np.full(len(cuts), i))
        before_a, before_b = before_a + len(x), before_b + len(y)
    a, b, to_a, to_b, owner = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b, to_a, to_b, owner))
    all_a, all_b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ends_a, ends_b))
    found = [(np.zeros(0, np.int64),) * 3]
    while True:
        open_ = (a < to_a) & (b < to_b)
        if not open_.all():
            a, b, to_a, to_b, owner = (x[open_] for x in (a, b, to_a, to_b, owner))
        if not len(a):
            break
        end_a, end_b = all_a[a], all_b[b]
        together = end_a == end_b
        found.append((owner[together], a[together], b[together]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    doc, at_a, at_b = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at_a)
    return doc[order], at_a[order], at_b[order]


def distinct_links(n_docs: int, doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each document's different links, packed, and how often it has them. Documents come in order."""
    links, times = [], []
    edges = np.searchsorted(doc, np.arange(n_docs + 1)).tolist()
    packed = a << 32 | b
    for i, j in zip(edges, edges[1:], strict=False):
        link, n = np.unique(packed[i:j], return_counts=True)
        links.append(link)
        times.append(n.astype(np.int32))
    return links, times
