"""Collocations: phrases whose words keep company more than their parts' counts suggest.

Frequent phrases are mined by sampling. A part of the documents proposes phrases. One
pass over all documents then counts the proposed phrases, and with them the border:
phrases that weren't proposed but whose shorter parts were. If a phrase of the border is
frequent after all, it is taken up, and another pass counts it and the border that it
adds. When no border phrase is frequent, no frequent phrase can be missing.

Which phrases are taken up is kept in a table of bits of one size, whatever the corpus
has, and sent to all tasks. Phrases that share a bit by chance are counted needlessly
and do no harm: what counts in the end is each phrase's exact number. Border phrases
travel as hashes, and phrases as text only once they are taken up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readframe.llm.batches import parts_by_size
from readframe.workspace import stored

MIN_COUNT, MAX_WORDS, TOP = 30, 4, 2000
SAMPLE = 8
# Phrases are added up by ranges of their hashes. Each part of the texts has a row for every range, so there are as many
# ranges for any corpus. Where they would have more text than this, each is divided into as many again.
RANGES, RANGE_BYTES = 64, 16 << 20
# Border phrases that are divided at once.
DIVIDED_BYTES = 32 << 20
# Text that a task counts at once.
PART_BYTES = 8 << 20
# 8 MB of bits.
BITS = 1 << 26
# Lower case for A-Z, a line end for marks that end a piece, a blank for a tab.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS))
PACKED = "range long, border binary, phrases binary, numbers binary"
TAKEN_ENTRY = np.dtype([("hash", "<u4"), ("n", "<u4")])
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    contained_share: int = 80,
    text_col: str = "text",
    group_col: str = "lang",
) -> DataFrame:
    """The best phrases of 2 to ``max_words`` words of each group of documents, ranked.

    Columns: the group (null: ``und``), ``rank``, ``phrase``, ``a`` (its count), ``l``
    and ``r`` (counts of its two parts), ``n`` (the group's words) and ``score``, which
    is ``2000000 * a / (l + r)`` rounded down, at the cut where it is lowest. A phrase
    inside a longer one that has ``contained_share`` per cent of its count is left out.
    Equal scores are ordered by count, then phrase. Words lie between blanks and tabs,
    phrases within pieces that end at punctuation and line ends, and A-Z count as a-z. A
    null or empty text has no words. Repeated rows count each time.
    """
    counts, words = frequent_phrases(docs, min_count, max_words, text_col, group_col)
    parts = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    phrases = parts.where(F.size("w") > 1)

    cut = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    left, right = (F.array_join(x, " ") for x in (F.slice("w", F.lit(1), F.col("k")), F.slice("w", F.col("k") + 1, F.size("w") - F.col("k"))))
    cut = cut.select("lang", "phrase", "a", "k", left.alias("left"), right.alias("right"))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals hold products beyond 64 bits.
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("at"))

    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.size("w") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size("w") - k + 1), lambda i: F.array_join(F.slice("w", i, k), " ")))
    )
    longer = phrases.where(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    contained = F.expr(f"100BD * cast(longer as decimal(20, 0)) >= {int(contained_share)}BD * cast(a as decimal(20, 0))")
    kept = lowest.join(longest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~contained)

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("at.score").desc(), F.col("a").desc(), "phrase"))
    ranked = kept.withColumn("rank", place).where(F.col("rank") <= top).join(words, "lang")
    return ranked.select(F.col("lang").alias(group_col), F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", "n", "at.score")


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, text_col: str = "text", group_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of up to ``max_words`` words that occur ``min_count`` times, and ``(lang, n)``, all words."""
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")).where("text != ''")
    size, divisions = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, 0
    while size > RANGE_BYTES * RANGES ** (divisions + 1):
        divisions += 1
    # What the sample proposes needs only its part of the count; phrases that fall short there are found in the border.
    in_sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    before, known = None, _bits(_counted(in_sample, max_words, None, None, max(2, min_count // SAMPLE), divisions))
    found = words = None
    while True:
        counted = stored(_counted(texts, max_words, before, known, min_count, divisions))
        if words is None:
            words = counted.where("phrase = ''").select("lang", "n")
        taken = counted.where("phrase != ''").select("lang", "phrase", "n")
        found = taken if found is None else found.unionByName(taken)
        missed = _bits(counted.where("hash is not null"))
        if not missed.any():
            return found, words
        before, known = known, known | missed


def _bits(phrases: DataFrame) -> np.ndarray:
    """The table in which each phrase's bit is set, as bytes. It has one size, so the driver can hold it."""
    at = F.col("hash").bitwiseAND(BITS - 1)
    # Spark's bitmaps number their bits from 1 on.
    pieces = phrases.groupBy(F.bitmap_bucket_number(at + 1).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at + 1)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for r in pieces.collect():
        start = (r.piece - 1) * len(r.bits)
        out[start : start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _counted(texts: DataFrame, max_words: int, before: np.ndarray | None, known: np.ndarray | None, min_count: int, divisions: int) -> DataFrame:
    """Phrases that occur ``min_count`` times: ``lang``, ``phrase`` and ``n`` of those taken up, ``hash`` alone of the border's.

    With ``known``, a phrase is counted if its two parts of one word less are known: under
    its text if it is known itself, else in the border. What was counted so with ``before``
    is left out. Without ``known`` all phrases are in the border. In the first pass an
    empty phrase has the number of all words.
    """
    border_entry = _border_entry(min_count)

    def frequent(rows):
        import pyarrow.compute as pc

        border = np.frombuffer(b"".join(rows["border"].to_pylist()), border_entry)
        hashes, at = np.unique(border["hash"], return_inverse=True)
        hashes = hashes[np.bincount(at, border["n"], len(hashes)) >= min_count].astype(np.int64)

        numbers = np.frombuffer(b"".join(rows["numbers"].to_pylist()), TAKEN_ENTRY)["n"].astype(np.int64)
        lines = b"".join(map(_unpacked, rows["phrases"].to_pylist()))
        edges = np.append(0, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1)
        phrases = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(lines)])
        taken = pa.table({"line": phrases, "n": numbers}).group_by("line", use_threads=False).aggregate([("n", "sum")])
        taken = taken.filter(pc.or_(pc.greater_equal(taken["n_sum"], min_count), pc.starts_with(taken["line"], "\t")))
        parts = [line[:-1].split("\t") for line in taken["line"].to_pylist()]
        return pa.table(
            {
                "lang": pa.array([unquote(lang) for _, lang in parts] + [None] * len(hashes), pa.string()),
                "phrase": pa.array([phrase for phrase, _ in parts] + [None] * len(hashes), pa.string()),
                "n": pa.chunked_array([*taken["n_sum"].chunks, pa.nulls(len(hashes), pa.int64())]),
                "hash": pa.chunked_array([pa.nulls(len(taken), pa.int64()), pa.array(hashes)]),
            }
        )

    rows = _packed_counts(texts, max_words, before, known, min_count)
    for division in range(divisions):
        rows = _divided(rows, division, border_entry)
    return rows.groupBy("range").applyInArrow(frequent, "lang string, phrase string, n long, hash long")


def _border_entry(min_count: int) -> np.dtype:
    # No part's number has to pass the least count.
    return np.dtype([("hash", "<u4"), ("n", "u1" if min_count < 256 else "<u4")])


def _packed_counts(texts: DataFrame, max_words: int, before: np.ndarray | None, known: np.ndarray | None, min_count: int) -> DataFrame:
    """What each part of the texts counts, by :func:`_counted`'s rule, packed in a row for each range of hashes.

    Most of the border are seen once or twice, so they are sent as 32 bits of the hash and a
    number. Two that share both range and bits may be taken up needlessly. The others have
    their text and language too, as compressed lines.
    """
    tables = texts.sparkSession.sparkContext.broadcast((before, known))
    border_entry = _border_entry(min_count)

    def count(batches: Iterator) -> Iterator:
        for part in (p for batch in batches for p in parts_by_size(batch, 1, PART_BYTES)):
            languages = part.column(0).dictionary_encode()
            border, taken, lines = [], [], []
            for i, lang in enumerate(languages.dictionary.to_pylist()):
                rows = part.column(1).take(pa.array(np.flatnonzero(languages.indices.to_numpy() == i)))
                end = f"\t{quote(lang, safe='')}\n".encode()
                for hashes, phrases, n in phrase_counts(rows.cast(pa.binary()).to_pylist(), lang, max_words, *tables.value):
                    entries = np.empty(len(n), border_entry if phrases is None else TAKEN_ENTRY)
                    entries["hash"], entries["n"] = hashes.astype(np.uint32), n if phrases else np.minimum(n, min_count)
                    (taken if phrases else border).append(((hashes >> np.uint64(32)) % np.uint64(RANGES), entries))
                    lines += [phrase + end for phrase in phrases or ()]
            yield _by_range(0, _joined(border, border_entry), _joined(taken, TAKEN_ENTRY), lines)

    return texts.mapInArrow(count, PACKED)


def _divided(rows: DataFrame, division: int, border_entry: np.dtype) -> DataFrame:
    """Packed counts whose ranges are each divided into ``RANGES``, by the next bits of the hashes."""

    def place(entries: np.ndarray) -> np.ndarray:
        return (entries["hash"] // RANGES**division % RANGES).astype(np.uint64)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (p for batch in batches for p in parts_by_size(batch, 1, DIVIDED_BYTES)):
            border = np.frombuffer(b"".join(some["border"].to_pylist()), border_entry)
            taken = np.frombuffer(b"".join(some["numbers"].to_pylist()), TAKEN_ENTRY)
            lines = b"".join(map(_unpacked, some["phrases"].to_pylist())).splitlines(keepends=True)
            yield _by_range(some["range"][0].as_py(), (place(border), border), (place(taken), taken), lines)

    return rows.groupBy("range").applyInArrow(divide, PACKED)


def _joined(found: list[tuple[np.ndarray, np.ndarray]], entry: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *(at for at, _ in found)]), np.concatenate([np.zeros(0, entry), *(x for _, x in found)])


def _by_range(above: int, border: tuple[np.ndarray, np.ndarray], taken: tuple[np.ndarray, np.ndarray], lines: list[bytes]) -> pa.RecordBatch:
    """A row for each range within ``above`` that has entries. ``border`` and ``taken`` are their ranges and themselves."""
    present = np.union1d(border[0], taken[0])

    def dealt(at: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        order = np.argsort(at, kind="stable")
        return order, list(pairwise([*np.searchsorted(at[order], present).tolist(), len(at)]))

    (border_order, border_edges), (taken_order, taken_edges) = dealt(border[0]), dealt(taken[0])
    entries, numbers, lines = border[1][border_order], taken[1][taken_order], [lines[i] for i in taken_order.tolist()]
    columns = {
        "range": pa.array(above * RANGES + present.astype(np.int64)),
        "border": pa.array([entries[a:b].tobytes() for a, b in border_edges if len(present)], pa.binary()),
        "phrases": pa.array([_packed(b"".join(lines[a:b])) for a, b in taken_edges if len(present)], pa.binary()),
        "numbers": pa.array([numbers[a:b].tobytes() for a, b in taken_edges if len(present)], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _packed(lines: bytes) -> bytes:
    """The lines compressed; their length comes first."""
    return len(lines).to_bytes(8, "little") + pa.compress(lines, "zstd", asbytes=True) if lines else b""


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True) if packed else b""


def phrase_counts(
    texts: list[bytes], lang: str, max_words: int, before: np.ndarray | None, known: np.ndarray | None
) -> Iterator[tuple[np.ndarray, list[bytes] | None, np.ndarray]]:
    """Hashes, texts (no list for the border) and numbers of the phrases in texts of one language, by :func:`_counted`'s rule."""
    import xxhash

    # Each word with the blank behind it, marks that end a piece being words too.
    text = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ") + b" "
    edges = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1)
    encoded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text)]).dictionary_encode()
    codes, different = encoded.indices.to_numpy(), [w[:-1] for w in encoded.dictionary.to_pylist()]
    codes = codes[np.array([w != b"" for w in different], bool)[codes]]
    words = np.array([w != b"\n" for w in different], bool)[codes]
    seed = xxhash.xxh32_intdigest(lang)  # phrases of different languages have different hashes
    word = np.array([xxhash.xxh64_intdigest(w, seed) for w in different], np.uint64)[codes]
    if before is None and known is not None:
        yield np.array([seed << 32], np.uint64), [b""], np.array([words.sum()])

    def taken_up(table: np.ndarray | None, eligible: np.ndarray) -> np.ndarray:
        out = np.zeros(len(eligible), bool)
        if table is not None:
            places = np.flatnonzero(eligible)
            at = hashes[places] & np.uint64(BITS - 1)
            out[places] = table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
        return out

    # Each place stands for the phrase that begins there. `now` and `then` tell whether it is taken up, and was before.
    hashes, parts_known, parts_before = word, words, words & (before is not None)
    for size in range(1, max_words + 1):
        now = parts_known if known is None else taken_up(known, parts_known)
        then = taken_up(before, parts_before)
        border = now if known is None else parts_known & ~now & ~parts_before
        for chosen, as_text in ((now & ~then & (known is not None), True), (border, False)):
            found = hashes[chosen]
            distinct, n = np.unique(found, return_counts=True)
            phrases = None
            if as_text and len(n):
                # Any place of a phrase gives its text.
                place = np.zeros(len(n), np.int64)
                place[np.searchsorted(distinct, found)] = np.flatnonzero(chosen)
                phrases = [b" ".join([different[c] for c in row]) for row in codes[place[:, None] + np.arange(size)].tolist()]
            if len(n):
                yield distinct, phrases, n
        parts_known, parts_before = now[:-1] & now[1:], then[:-1] & then[1:]
        mixed = (hashes[:-1] ^ hashes[:-1] >> np.uint64(29)) * FACTOR + word[size:] * MIX
        hashes = mixed ^ mixed >> np.uint64(32)
