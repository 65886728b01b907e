"""Removal of text blocks that an earlier document already has, by line alignment.

A run is the shortest row of lines from a given one on, or back from it, that is long
enough to be deleted; for most lines it is the line itself. Documents that share a run
are found through its hash. A rare run links all documents that have it. A frequent one
links each of them to the first alone, so links grow with the number of lines, not with
its square, and still every run that was seen before leads to a document that has it.
Linked documents are aligned by patience diff: lines that occur once in both are
matched in their longest common order, and matches grow from there. Blocks that moved,
or whose lines repeat, are then found by their runs. As runs in both directions cover a
block to its ends, it goes as a whole, however many documents have it. Blocks that are
long enough are deleted from the later document, the one with the larger id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.workspace import stored

# A block is deleted if its lines have at least so many characters in all.
MIN_CHARS = 40
# A run in up to so many documents is rare.
RARE = 8
# Odd, so that it has an inverse among 64-bit integers.
HASH_BASE = 0x9E3779B97F4A7C15
BACK_BASE = pow(HASH_BASE, -1, 1 << 64)


def remove_shared_blocks(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    rare: int = RARE,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "n_removed",
) -> DataFrame:
    """The input with shared blocks deleted from ``text_col``, and ``n_removed``, the number of deleted lines.

    No row is dropped; a text of which nothing is left is empty. Rows with a null
    id or text stay as they are and take no part. Rows that are equal in id and
    text are one document and get the same text. Rows that are equal in id alone
    are ordered by a hash of their text. An input column named as ``count_col``
    is replaced.
    """
    docs = docs.drop(count_col)
    # The input travels as one column, so that none of its names can clash with those used here.
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.struct(F.col("row")[id_col].alias("id"), F.xxhash64(F.col("row")[text_col]).alias("text_hash")).alias("key"))
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    sequences = rows.where(F.col("key.id").isNotNull() & text.isNotNull()).select(
        F.col("key").alias("doc"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.transform(lines, F.length).alias("sizes")
    )
    sequences = stored(sequences.dropDuplicates(["doc"]))

    def aligned(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            later, ids, removed = batch.column(0), [], []
            for i, (old, new, sizes) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
                if gone := shared_lines(old, new, sizes, min_chars):
                    ids.append(i)
                    removed.append(gone)
            yield pa.RecordBatch.from_arrays([later.take(pa.array(ids, pa.int32())), pa.array(removed, pa.list_(pa.int32()))], names=["doc", "removed"])

    def kept(batches: Iterator) -> Iterator:
        import pyarrow as pa

        runs_type = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())]))
        for batch in batches:
            gone = [sorted(set().union(*parts)) for parts in batch.column(1).to_pylist()]
            runs = [_runs_between(g, n) for g, n in zip(gone, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, runs_type), pa.array(map(len, gone), pa.int32())], names=["doc", "runs", "n"])

    doc_type = sequences.schema["doc"].dataType.simpleString()
    pairs = linked_documents(sequences, min_chars, rare)
    old, new = sequences.select(F.col("doc").alias("earlier"), F.col("lines").alias("old")), sequences.select(F.col("doc").alias("later"), F.col("lines").alias("new"), "sizes")
    # Many documents may be linked to one earlier one; joined last, its lines aren't shuffled once for each.
    blocks = pairs.join(new, "later").join(old, "earlier").select("later", "old", "new", "sizes").mapInArrow(aligned, f"doc {doc_type}, removed array<int>")
    gathered = blocks.groupBy("doc").agg(F.collect_list("removed").alias("removed"))
    gathered = gathered.join(sequences.select("doc", F.size("lines").alias("n_lines")), "doc").select("doc", "removed", "n_lines")
    runs = gathered.mapInArrow(kept, f"doc {doc_type}, runs array<struct<start:int,n:int>>, n int")
    runs = stored(runs.select(F.col("doc").alias("changed"), "runs", F.col("n").alias("removed")))

    joined = rows.join(runs, F.col("key") == F.col("changed"), "left")
    left = F.array_join(F.flatten(F.transform("runs", lambda r: F.slice(lines, r["start"] + 1, r["n"]))), "\n")
    new = F.when(F.col("runs").isNull(), text).otherwise(left)
    columns = [new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce("removed", F.lit(0)).alias(count_col))


def linked_documents(sequences: DataFrame, min_chars: int, rare: int) -> DataFrame:
    """Distinct pairs ``earlier``, ``later`` of documents that share a run of lines."""

    def found(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            n_lines = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            lines, sizes = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            docs, runs = [], []
            # With another base, a run back is never taken for one forward, unless it is a single line.
            for step, base in ((1, HASH_BASE), (-1, BACK_BASE)):
                starts, hashes = run_hashes(lines[::step], sizes[::step], n_lines[::step], min_chars, from_blank=True, base=base)
                docs.append(np.repeat(np.arange(len(n_lines))[::step], n_lines[::step])[starts])
                runs.append(hashes)
            docs, runs = np.concatenate(docs), np.concatenate(runs)
            order = np.lexsort((runs, docs))
            docs, runs = docs[order], runs[order]
            new = np.ones(len(runs), bool)
            new[1:] = (docs[1:] != docs[:-1]) | (runs[1:] != runs[:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(docs[new])), pa.array(runs[new])], names=["doc", "run"])

    doc_type = sequences.schema["doc"].dataType.simpleString()
    held = sequences.select("doc", "lines", "sizes").mapInArrow(found, f"doc {doc_type}, run bigint")
    # Both are written, so that the join stands alone: only then may Spark deal a very frequent run over many tasks.
    shared = stored(held.groupBy("run").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1"))
    held = stored(held.join(shared, "run"))
    to_first = held.where((F.col("n") > rare) & (F.col("doc") != F.col("first"))).select(F.col("first").alias("earlier"), F.col("doc").alias("later"))
    # At most `rare` documents each.
    groups = held.where(F.col("n") <= rare).groupBy("run").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    groups = groups.select("docs", F.posexplode("docs").alias("place", "later"))
    to_each = groups.select(F.explode(F.slice("docs", F.lit(1), F.col("place"))).alias("earlier"), "later")
    return to_first.union(to_each).distinct()


def run_hashes(
    lines: np.ndarray, sizes: np.ndarray, n_lines: np.ndarray, min_chars: int, from_blank: bool = False, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """First lines and hashes of the shortest runs that have ``min_chars`` characters.

    Lines of several documents follow each other; ``n_lines`` has their numbers. A
    run begins at each line that isn't blank, or with ``from_blank`` at any, if its
    document has enough text from there on.
    """
    last = np.repeat(np.cumsum(n_lines), n_lines)
    ends = run_ends(sizes, min_chars)
    starts = np.flatnonzero((ends <= last) & (from_blank | (sizes > 0)))
    # A run's hash is the sum of its lines' hashes times rising powers of the base: a difference of two sums, scaled back.
    powers, back = (np.cumprod(np.full(len(lines), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * powers))
    return starts, ((sums[ends[starts]] - sums[starts]) * back[starts]).view(np.int64)


def run_ends(sizes: np.ndarray, min_chars: int) -> np.ndarray:
    """For each line, the end of the shortest run from there on; beyond the last line if there isn't enough text."""
    chars = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return np.searchsorted(chars, chars[:-1] + max(min_chars, 1))


def shared_lines(old: Sequence[int], new: Sequence[int], sizes: Sequence[int], min_chars: int) -> list[int]:
    """Numbers of the new document's lines that lie in blocks of at least ``min_chars`` shared with the old one."""
    out: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(old, new), (-2, -2)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[x] for x in block) >= min_chars:
                out.update(block)
            block = []
        block.append(j)
        last = (i, j)
    known = set(old)
    if any(x in known and j not in out for j, x in enumerate(new)):
        out.update(lines_in_shared_runs(old, new, sizes, min_chars))
    return sorted(out)


def lines_in_shared_runs(old: Sequence[int], new: Sequence[int], sizes: Sequence[int], min_chars: int) -> list[int]:
    """Numbers of the new document's lines in runs that the old one has anywhere, in whatever order and however often."""
    size = dict(zip(new, sizes, strict=True))
    lines = np.array([*old, *new], np.int64)
    # No shared run has a line that the new document lacks, so the size of such a line doesn't matter.
    chars = np.array([*(size.get(x, min_chars) for x in old), *sizes], np.int64)
    n_lines, is_new = np.array([len(old), len(new)]), np.arange(len(lines)) >= len(old)
    shared = np.zeros(len(lines), bool)
    for step in (1, -1):
        starts, runs = run_hashes(lines[::step], chars[::step], n_lines[::step], min_chars, from_blank=True)
        in_new = is_new[::step][starts]
        found = starts[in_new & np.isin(runs, runs[~in_new])]
        edges = np.bincount(found, minlength=len(lines) + 1) - np.bincount(run_ends(chars[::step], min_chars)[found], minlength=len(lines) + 1)
        shared |= (np.cumsum(edges)[:-1] > 0)[::step]
    return np.flatnonzero(shared[len(old) :]).tolist()


def patience_matches(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Matched positions in both sequences, in order."""
    matches = []
    todo = [(0, len(old), 0, len(new))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_old, in_new = Counter(old[a:a_end]), Counter(new[b:b_end])
        place = {old[i]: i for i in range(a, a_end) if in_old[old[i]] == 1 and in_new.get(old[i]) == 1}
        anchors = _longest_rise([(place[new[j]], j) for j in range(b, b_end) if new[j] in place])
        # Each stretch begins with its anchor, so matches grow from there on both sides.
        if anchors:
            for (i, j), (i_next, j_next) in zip(anchors, [*anchors[1:], (a_end, b_end)], strict=True):
                todo.append((i, i_next, j, j_next))
            todo.append((a, anchors[0][0], b, anchors[0][1]))
    return sorted(matches, key=lambda m: m[1])


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part, in order, in which the first numbers rise; patience sorting finds it."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        tops[pile : pile + 1] = [i]
        ends[pile : pile + 1] = [k]
        before[k] = ends[pile - 1] if pile else -1
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _runs_between(gone: list[int], n: int) -> list[dict[str, int]]:
    """Runs of the ``n`` lines that aren't ``gone``."""
    edges = [-1, *gone, n]
    return [{"start": a + 1, "n": b - a - 1} for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
