"""Near-duplicate documents by SimHash, joined through binary tries.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of a text's word shingles. Documents are linked if their fingerprints differ in
few bits. Links are found by joining a binary trie of the distinct fingerprints
with itself: pairs of nodes are followed down together, their differing bits are
added up, and a pair is dropped once it has more than allowed.

To spread the work, fingerprints are filed in several tries, each of which begins
with another block of bits. Two fingerprints that differ in at most ``d`` of 64
bits agree on one of ``d + 1`` blocks, so every link lies below a first block that
both share. Below a block that too many share, the rest of the bits is filed again
in the same way. Tasks report what hangs together, not all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from readframe.llm.components import component_roots
from readframe.workspace import stored

SEED = 42
# Texts are read in parts of about this size; it bounds memory, not what is read.
PART_BYTES = 1 << 20
# Fingerprints that one task joins at once; larger tries are split further.
TRIE_ROWS = 1 << 15
# Node pairs that are followed down at once.
PAIR_ROWS = 1 << 17


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the row's own included.
    A text that is null or has no word has fingerprint zero and is linked like any
    other. A text of fewer words than a shingle is one shingle. Repeated rows
    share a component. A null id gets its component's smallest id, which is null
    only if no row there has one.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    ids = prints.groupBy("bits").agg(F.min(id_col).alias("first_id"))
    roots = component_roots(fingerprint_links(ids.select("bits"), max_bits))
    members = stored(ids.join(roots, ids.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = members.join(smallest, "root").select("bits", "component_id")
    return prints.join(components, "bits").select(id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``bits``, its fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            bits = np.array([simhash((t or "").encode(), shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=[id_col, "bits"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(hashed, StructType([StructField(id_col, rows.schema[0].dataType), StructField("bits", LongType())]))


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text; A-Z count as a-z, and ASCII white space parts words."""
    from xxhash import xxh64_intdigest

    ones, n, words = np.zeros(64, np.int64), 0, []
    for at, end in _parts(text):
        words = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
        words = words + text[at:end].lower().split()
        shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
        if end == len(text) and not n and 0 < len(words) < shingle_words:
            shingles = [words]
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _parts(text: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of parts that end at white space."""
    at = 0
    while at < len(text):
        space = re.compile(rb"[ \t-\r]").search(text, at + PART_BYTES)
        end = space.start() if space else len(text)
        yield at, end
        at = end


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Links found below one trie root are reduced to as many as connect the same
    fingerprints.
    """
    (bits,) = prints.columns
    tries = _filed(prints.select(F.col(bits).alias("bits"), F.col(bits).alias("path"), F.lit("").alias("trie")), 0, max_bits)
    fixed, done = 64 // (max_bits + 1), []
    while True:
        tries = tries.withColumn("root", F.shiftrightunsigned("path", 64 - fixed))
        crowded = stored(tries.groupBy("trie", "root").count().where(F.col("count") > TRIE_ROWS).select("trie", "root"))
        if crowded.isEmpty() or (64 - fixed) <= max_bits:
            done.append(tries)
            break
        done.append(tries.join(crowded, ["trie", "root"], "left_anti").select(tries.columns))
        tries = _filed(tries.join(crowded, ["trie", "root"], "left_semi"), fixed, max_bits)
        fixed += (64 - fixed) // (max_bits + 1)
    links = [
        part.repartition("trie", "root")
        .sortWithinPartitions("trie", "path")
        .select("trie", "root", "path", "bits")
        .mapInArrow(lambda batches: _joined_tries(batches, max_bits), "a bigint, b bigint")
        for part in done
    ]
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _filed(rows: DataFrame, fixed: int, max_bits: int) -> DataFrame:
    """Each row once for each block of the bits after the first ``fixed``, that block moved to their front."""
    free = 64 - fixed
    width = free // (max_bits + 1)
    low = F.col("path").bitwiseAND(F.lit((1 << free) - 1 if free < 64 else -1))
    high = F.col("path").bitwiseAND(F.lit(-(1 << free) if free < 64 else 0))

    def moved(j: int) -> Column:
        if not j:
            return F.col("path")
        turned = F.shiftleft(low, j * width).bitwiseOR(F.shiftrightunsigned(low, free - j * width))
        return high.bitwiseOR(turned.bitwiseAND(F.lit((1 << free) - 1 if free < 64 else -1)))

    blocks = F.array(*(F.struct(F.concat("trie", F.lit(f"{j}.")).alias("trie"), moved(j).alias("path")) for j in range(max_bits + 1)))
    return rows.select("bits", F.explode(blocks).alias("t")).select("bits", "t.path", "t.trie")


def _joined_tries(batches: Iterator, max_bits: int) -> Iterator:
    """Joins each trie root's rows, which follow each other, and gives links that connect them."""
    import pyarrow as pa

    held: list = []
    rows = 0

    def links(table: pa.Table) -> pa.RecordBatch:
        path, bits = (table[c].to_numpy().view(np.uint64) for c in ("path", "bits"))
        group = _group_starts(table)
        top = connected(path, group, max_bits)
        own = np.flatnonzero(top != np.arange(len(top)))
        return pa.RecordBatch.from_pydict({"a": bits[own].view(np.int64), "b": bits[top[own]].view(np.int64)})

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 2 * TRIE_ROWS:
            table = pa.Table.from_batches(held)
            cut = int(_group_starts(table)[-1])  # the last group may go on
            if cut:
                yield links(table.slice(0, cut))
                held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield links(pa.Table.from_batches(held))


def _group_starts(table) -> np.ndarray:
    """Per row, the number of its trie root's first row."""
    trie = table["trie"].combine_chunks().dictionary_encode()
    trie = (trie.combine_chunks() if hasattr(trie, "combine_chunks") else trie).indices.to_numpy()
    root = table["root"].to_numpy()
    new = np.ones(len(root), bool)
    new[1:] = (root[1:] != root[:-1]) | (trie[1:] != trie[:-1])
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def connected(path: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Per row, the first row that it hangs together with through differences of up to ``max_bits``.

    Rows are sorted by path within their group. A trie node is a range of rows
    with the same first bits.
    """
    top = np.arange(len(path))
    first = np.unique(group)
    last = np.append(first[1:], len(path))
    many = last - first > 1
    first, last = first[many], last[many]
    todo = [(0, first, last, first, last, np.zeros(len(first), np.int64))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        depth, a, a_end, b, b_end, apart = todo.pop()
        if len(a) > PAIR_ROWS:
            half = len(a) // 2
            todo += [(depth, *(x[:half] for x in (a, a_end, b, b_end, apart))), (depth, *(x[half:] for x in (a, a_end, b, b_end, apart)))]
            continue
        # Two leaves: what is left of their paths is compared at once.
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(path[x] ^ path[y]) <= max_bits
        _join(top, x[near], y[near])
        a, a_end, b, b_end, apart = (v[~leaves] for v in (a, a_end, b, b_end, apart))
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum((path >> np.uint64(63 - depth)) & np.uint64(1))).astype(np.int64)
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = [
            (a, a_mid, b, b_mid, apart),
            (a_mid, a_end, b_mid, b_end, apart),
            (a, a_mid, b_mid, b_end, apart + 1),
            tuple(v[~same] for v in (a_mid, a_end, b, b_mid, apart + 1)),
        ]
        a, a_end, b, b_end, apart = map(np.concatenate, zip(*children, strict=True))
        alive = (a < a_end) & (b < b_end) & (apart <= max_bits) & ~((a == b) & (a_end - a == 1))
        todo.append((depth + 1, *(v[alive] for v in (a, a_end, b, b_end, apart))))
    return top


def _join(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of each a and b in ``top``, where every row points at its set's first row."""
    while len(a):
        a, b = top[a], top[b]
        other = a != b
        a, b = np.minimum(a[other], b[other]), np.maximum(a[other], b[other])
        if not len(a):
            return
        np.minimum.at(top, b, a)
        while not np.array_equal(up := top[top], top):
            top[:] = up
