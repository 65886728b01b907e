"""Per-base views of alignments: CIGAR walks, genome bases, covariates."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readframe.functions import cigar as cg
from readframe.functions import flags as fl
from readframe.functions.quality import PHRED_OFFSET
from readframe.sources.fasta import DEFAULT_BLOCK_SIZE, with_genome_text
from readframe.sources.vcf import read_vcf
from readframe.workspace import ship_by_value

ship_by_value(__name__)

BASE_COLUMNS = ["sample", "read_group", "qname", "flag", "mapq", "contig", "pos", "read_offset", "op", "base", "q"]

def walkable(aln: DataFrame) -> DataFrame:
    """Rows whose CIGAR can be walked: mapped, placed, with a sequence and a sane CIGAR."""
    return aln.where(
        fl.none_set(fl.UNMAPPED) & F.col("pos").isNotNull() & F.col("seq").isNotNull()
        & F.col("cigar").isNotNull() & ~cg.is_bad("cigar", "seq")
    )


_EVENT = "pos long, read_offset int, op string, base string, q int, len int, anchor boolean"
_OPS = "MID"
_COMPLEMENT = dict(zip("ACGT", "TGCA", strict=True))


def explode_bases(aln: DataFrame, keep: list[str] | None = None, ops: str = _OPS, covariates: bool = False, genome: str | None = None) -> DataFrame:
    """One row per aligned read base (op 'M') and per insertion or deletion; ``ops`` tells which of them.

    M, = and X bases give op 'M' at their genome position with the read base
    and its quality; an insertion gives one 'I' row at the genome position
    before it with the inserted bases and their least quality; a deletion
    gives one 'D' row at its first deleted position. S, H, N and P give none.

    Output: ``keep`` columns, then pos, read_offset, op, base, q, len (the event
    length) and anchor (whether an insertion or deletion follows the base). With
    ``covariates`` M bases also have their ``position`` and ``dinuc`` in sequencing
    direction. ``genome`` names a column with the genome's text from each read's pos on;
    from it M and D rows get ``ref``, the genome base there.

    Many reads are taken apart at once by array operations on their letters.
    """
    keep = keep if keep is not None else ["sample", "read_group", "qname", "flag", "mapq", "contig"]
    src = walkable(aln)
    if "M" not in ops:
        src = src.where(F.col("cigar").rlike(f"[{ops}]"))
    given = {"pos": F.col("pos"), "cigar": F.col("cigar"), "seq": F.col("seq"), "qual": F.col("qual")}
    event = T.StructType.fromDDL(_EVENT)
    if covariates:
        given["reverse"] = F.coalesce(fl.any_set(fl.REVERSE), F.lit(False))
        event = event.add("position", T.IntegerType()).add("dinuc", T.StringType())
    if genome:
        given["genome"] = F.col(genome)
        event = event.add("ref", T.StringType())
    names, columns = list(given), event.names

    @F.arrow_udf(T.ArrayType(event))
    def events(*reads: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(reads), names=names)
        found = [(row, pa.StructArray.from_arrays([of_row[c] for c in columns], columns)) for row, of_row in _events(batch, ops)]
        row, rows = np.concatenate([row for row, _ in found]), pa.concat_arrays([of_rows for _, of_rows in found])
        if len(found[-1][0]) < len(row):
            order = np.argsort(row, kind="stable")
            row, rows = row[order], rows.take(pa.array(order))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)), rows)

    return src.select(*keep, F.inline(events(*given.values())))


def _steps(cigar: str) -> list[tuple[int, int, int, int, bool]]:
    """M, I and D operations: which of these, length, offsets in genome and read, and whether I or D follows."""
    out, g, r = [], 0, 0
    items = re.findall("([0-9]+)([MIDNSHP=X])", cigar)
    for (length, op), (_, following) in zip(items, [*items[1:], (0, "")], strict=True):
        kind, n = "M" if op in "=X" else op, int(length)
        if kind in _OPS:
            out.append((_OPS.index(kind), n, g, r, following in ("I", "D")))
        g += n if kind in "MDN" else 0
        r += n if kind in "MIS" else 0
    return out


class _Letters:
    """The letters of a column of texts, by row and offset."""

    def __init__(self, texts: pa.Array):
        texts = [t or "" for t in texts.to_pylist()]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        # One letter more, so that offsets beyond the last text can be looked up.
        self._codes = np.frombuffer(("".join(texts) + "N").encode("utf-32-le"), np.uint32)

    def at(self, row: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Their codes, and which offsets lie within the text."""
        return self._codes[np.clip(self._starts[row] + offset, 0, len(self._codes) - 1)], (offset >= 0) & (offset < self.sizes[row])


def _ranked(codes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The different letters, and each code's place among them."""
    present = np.flatnonzero(np.bincount(codes)) if len(codes) else np.zeros(0, np.int64)
    place = np.zeros(present[-1] + 1 if len(present) else 1, np.int64)
    place[present] = np.arange(len(present))
    return [chr(c) for c in present], place[codes]


def _texts(codes: np.ndarray, known: np.ndarray) -> pa.Array:
    letters, place = _ranked(codes)
    return pa.array(letters, pa.string()).take(pa.array(place, mask=~known))


def _events(reads: pa.RecordBatch, ops: str) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """The reads' M bases, and then their insertions and deletions: each row's read, and its columns."""
    cigars = reads["cigar"].dictionary_encode()
    steps = [_steps(c) for c in cigars.dictionary.to_pylist()]
    count, cigar = np.array([len(s) for s in steps]), cigars.indices.to_numpy()
    read = np.repeat(np.arange(reads.num_rows), count[cigar])
    step = np.arange(len(read)) - np.repeat(np.cumsum(count[cigar]) - count[cigar], count[cigar]) + (np.cumsum(count) - count)[cigar[read]]
    kind, size, g, r, anchor = np.array([s for of_one in steps for s in of_one], np.int64).reshape(-1, 5)[step].T
    start = reads["pos"].to_numpy()
    seq, qual = _Letters(reads["seq"]), _Letters(reads["qual"])
    genome = _Letters(reads["genome"]) if "genome" in reads.schema.names else None

    if "M" in ops:
        matched = np.flatnonzero(kind == 0)
        n = size[matched]
        of = np.repeat(matched, n)
        i = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        row, offset = read[of], r[of] + i
        letter, known = seq.at(row, offset)
        q, graded = qual.at(row, offset)
        columns = {
            "pos": pa.array(start[row] + g[of] + i), "read_offset": pa.array(offset.astype(np.int32)), "op": pa.repeat("M", len(of)),
            "base": _texts(letter, known), "q": pa.array(q.astype(np.int32) - PHRED_OFFSET, mask=~graded),
            "len": pa.array(np.ones(len(of), np.int32)), "anchor": pa.array((anchor[of] > 0) & (i == size[of] - 1)),
        }
        if "reverse" in reads.schema.names:
            columns |= _covariates(seq, row, offset, letter, reads["reverse"].to_numpy(zero_copy_only=False)[row])
        if genome:
            columns["ref"] = _texts(*genome.at(row, g[of] + i))
        yield row, columns

    if ops != "M":
        gaps = np.flatnonzero((kind > 0) & np.isin(kind, [_OPS.index(op) for op in ops]))
        row, inserted = read[gaps], kind[gaps] == _OPS.index("I")
        bases, q = [None] * len(gaps), [None] * len(gaps)
        for k in np.flatnonzero(inserted).tolist():
            first, last = r[gaps[k]], r[gaps[k]] + size[gaps[k]]
            bases[k] = reads["seq"][int(row[k])].as_py()[first:last]
            q[k] = min((ord(c) - PHRED_OFFSET for c in (reads["qual"][int(row[k])].as_py() or "")[first:last]), default=None)
        columns = {
            "pos": pa.array(start[row] + g[gaps] - inserted), "read_offset": pa.array(r[gaps].astype(np.int32)), "op": pa.array(np.where(inserted, "I", "D").tolist(), pa.string()),
            "base": pa.array(bases, pa.string()), "q": pa.array(q, pa.int32()), "len": pa.array(size[gaps].astype(np.int32)), "anchor": pa.array(np.zeros(len(gaps), bool)),
            "position": pa.nulls(len(gaps), pa.int32()), "dinuc": pa.nulls(len(gaps), pa.string()),
        }
        if genome:
            letter, known = genome.at(row, g[gaps])
            columns["ref"] = _texts(letter, known & ~inserted)
        yield row, columns


def _covariates(seq: _Letters, row: np.ndarray, offset: np.ndarray, letter: np.ndarray, reverse: np.ndarray) -> dict[str, pa.Array]:
    """``position`` and ``dinuc`` of bases in sequencing direction; a read's first base has the dinucleotide NN."""
    position = np.where(reverse, seq.sizes[row] - 1 - offset, offset)
    earlier, _ = seq.at(row, offset + np.where(reverse, 1, -1))
    letters, place = _ranked(np.concatenate([earlier, letter]))
    letters = [c.upper() for c in letters]
    other = [_COMPLEMENT.get(c, c) for c in letters]
    pairs = [a + b for strand in (letters, other) for a in strand for b in strand]
    pair = (reverse * len(letters) + place[: len(row)]) * len(letters) + place[len(row) :]
    dinuc = pa.array([*pairs, "NN"], pa.string()).take(pa.array(np.where(position == 0, len(pairs), pair)))
    return {"position": pa.array(position.astype(np.int32)), "dinuc": dinuc}


def explode_bases_view(aln: DataFrame, genome: str | None = None) -> DataFrame:
    """:func:`explode_bases` with exactly the public base columns, and ``ref`` if a column has the ``genome``."""
    return explode_bases(aln, genome=genome).select(*BASE_COLUMNS, *(["ref"] if genome else []))


def attach_reference(aln: DataFrame, blocks: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The reads' bases with ``ref``, the genome base at (contig, pos); NULL for I rows and off-genome positions.

    Each read fetches its stretch of the genome, so bases aren't joined one by one.
    """
    return explode_bases_view(with_genome_window(aln, blocks, block_size), "ref_seq")


def with_genome_window(aln: DataFrame, blocks: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``ref_seq``: genome bases from ``pos`` to the alignment's end, joined once per read."""
    return with_genome_text(aln, blocks, F.col("pos"), cg.ref_end("pos", "cigar"), "ref_seq", block_size)


def known_positions(known_sites: DataFrame) -> DataFrame:
    """Distinct (contig, pos) covered by known sites: pos to pos + length(ref) - 1."""
    sites = read_vcf(known_sites) if "chrom" in known_sites.columns else known_sites
    return (
        sites.select("contig", "pos", "ref")
        .distinct()
        .select("contig", F.explode(F.sequence(F.col("pos"), F.col("pos") + F.greatest(F.length("ref"), F.lit(1)) - 1)).alias("pos"))
        .distinct()
    )


def mask_known_sites(bases: DataFrame, known_sites: DataFrame) -> DataFrame:
    """Drop base rows at positions a known site covers (I rows by their anchor)."""
    kp = known_positions(known_sites)
    return bases.join(kp, ["contig", "pos"], "left_anti").select(*bases.columns)


def without_known_sites(blocks: DataFrame, known_sites: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The genome's blocks with N at every position that a known site covers."""
    block = F.floor((F.col("start") - 1) / block_size)
    covered = known_positions(known_sites).groupBy("contig", F.floor((F.col("pos") - 1) / block_size).alias("_block")).agg(F.collect_list("pos").alias("_known"))
    rows = blocks.withColumn("_block", block).join(covered, ["contig", "_block"], "left")
    at = F.transform("_known", lambda p: (p - F.col("start") + 1).cast("int"))
    hidden = F.aggregate(at, F.col("seq"), lambda text, p: F.when(p <= F.length(text), F.overlay(text, F.lit("N"), p)).otherwise(text))
    return rows.withColumn("seq", F.coalesce(hidden, "seq")).select(*blocks.columns)


def base_covariates(aln: DataFrame) -> DataFrame:
    """M bases with read group, reported quality, cycle ``position`` and ``dinuc``."""
    return explode_bases(aln, ops="M", covariates=True).select(*BASE_COLUMNS, "position", "dinuc")
