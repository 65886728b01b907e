"""The genome FASTA as positioned blocks plus a contig dictionary.

Every line learns its contig and its offset in that contig from two-level
prefix sums over line numbers: per bin of lines a small summary table, then
running sums inside each bin. No step holds a whole contig in one task, and
positions do not depend on the line width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

LINES_PER_BIN = 8192
DEFAULT_BLOCK_SIZE = 1000


def _positioned_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sequence lines with (contig, first base position) and the contig table."""
    base = lines.select(
        F.col("line_no"),
        F.col("line").startswith(">").alias("is_header"),
        F.when(F.col("line").startswith(">"), F.regexp_extract("line", r"^>(\S*)", 1)).alias("name"),
        F.when(~F.col("line").startswith(">"), F.regexp_replace("line", r"\s+$", "")).alias("bases"),
    ).withColumn("bin", F.floor(F.col("line_no") / LINES_PER_BIN))
    base = base.withColumn("n", F.coalesce(F.length("bases"), F.lit(0)).cast("long"))

    # Bin summaries: bases per bin and the last header line inside it (one row per bin).
    bins = base.groupBy("bin").agg(
        F.sum("n").alias("bin_bases"),
        F.max(F.when(F.col("is_header"), F.col("line_no"))).alias("bin_last_header"),
    )
    wb = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(
        "bin",
        F.coalesce(F.sum("bin_bases").over(wb), F.lit(0)).alias("bases_before_bin"),
        F.max("bin_last_header").over(wb).alias("header_before_bin"),
    )
    wl = Window.partitionBy("bin").orderBy("line_no")
    within = base.join(bins, "bin").select(
        "line_no",
        "is_header",
        "name",
        "bases",
        "n",
        (
            F.col("bases_before_bin")
            + F.coalesce(F.sum("n").over(wl.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ).alias("offset"),
        F.coalesce(
            F.max(F.when(F.col("is_header"), F.col("line_no"))).over(
                wl.rowsBetween(Window.unboundedPreceding, 0)
            ),
            F.col("header_before_bin"),
        ).alias("header_line"),
    )
    headers = within.where("is_header").select(
        F.col("line_no").alias("header_line"), F.col("name").alias("contig"), F.col("offset").alias("contig_offset")
    )
    contig_rank = F.row_number().over(Window.orderBy("header_line")) - 1
    seq_lines = within.where(~F.col("is_header") & F.col("header_line").isNotNull() & (F.col("n") > 0))
    seq_lines = seq_lines.join(headers, "header_line").select(
        "contig", (F.col("offset") - F.col("contig_offset") + 1).alias("start"), "bases", "n"
    )
    lengths = seq_lines.groupBy("contig").agg(F.sum("n").alias("length"))
    contigs = (
        headers.join(lengths, "contig", "left")
        .select("contig", contig_rank.cast("int").alias("contig_rank"), F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    )
    return seq_lines, contigs


def read_fasta(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """``(blocks, contigs)`` from numbered FASTA lines.

    blocks: ``(contig, start, seq)`` with start = 1, 1 + block_size, ...;
    seq upper-cased, N kept. contigs: ``(contig, contig_rank, length)`` with
    0-based rank in header order.
    """
    seq_lines, contigs = _positioned_lines(lines)
    first_block = F.floor((F.col("start") - 1) / block_size)
    last_block = F.floor((F.col("start") + F.col("n") - 2) / block_size)
    pieces = seq_lines.select(
        "contig", "start", "bases", F.explode(F.sequence(first_block, last_block)).alias("block")
    )
    bstart = F.col("block") * block_size + 1
    lo = F.greatest(bstart, F.col("start"))
    hi = F.least(bstart + block_size - 1, F.col("start") + F.length("bases") - 1)
    pieces = pieces.select(
        "contig",
        "block",
        F.struct(lo.alias("at"), F.substring("bases", (lo - F.col("start") + 1).cast("int"), (hi - lo + 1).cast("int")).alias("s")).alias("piece"),
    )
    blocks = pieces.groupBy("contig", "block").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    blocks = blocks.select(
        "contig",
        (F.col("block") * block_size + 1).cast("long").alias("start"),
        F.upper(F.array_join(F.transform("pieces", lambda p: p["s"]), "")).alias("seq"),
    )
    return blocks, contigs


def genome_windows(blocks: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, following: int = 1) -> DataFrame:
    """``(contig, block, wstart, wseq)``: each block with the ``following`` ones after it.

    A span that starts in block b and has at most ``following * block_size + 1``
    bases lies wholly inside window b, so one equi-join fetches its genome.
    """
    block = F.floor((F.col("start") - 1) / block_size)
    w = blocks.select("contig", block.alias("block"), F.col("start").alias("wstart"), F.col("seq").alias("wseq"))
    for k in range(1, following + 1):
        after = blocks.select("contig", (block - k).alias("block"), F.col("seq").alias("_next"))
        w = w.join(after, ["contig", "block"], "left")
        w = w.select("contig", "block", "wstart", F.concat("wseq", F.coalesce("_next", F.lit(""))).alias("wseq"))
    return w


def with_genome_text(rows: DataFrame, blocks: DataFrame, start: Column, end: Column, name: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``name``: the genome of each row's ``contig`` from ``start`` to ``end``, however long.

    Most spans lie in two blocks and share those windows. Longer ones get windows
    of their own. Text ends where the contig does; a span that begins off the
    genome gets NULL.
    """
    first, last = F.floor((start - 1) / block_size), F.floor((end - 1) / block_size)
    keyed = rows.withColumns({"_first": first, "_last": F.when(last > first + 1, last)})
    long = keyed.where(F.col("_last").isNotNull()).select("contig", "_first", "_last").distinct()
    pieces = long.select("*", F.explode(F.sequence("_first", "_last")).alias("block")).join(
        blocks.select("contig", F.floor((F.col("start") - 1) / block_size).alias("block"), "start", "seq"), ["contig", "block"]
    )
    joined = pieces.groupBy("contig", "_first", "_last").agg(F.array_sort(F.collect_list(F.struct("start", "seq"))).alias("p"))
    own = joined.select("contig", "_first", "_last", F.col("p")[0]["start"].alias("wstart"), F.array_join(F.col("p.seq"), "").alias("wseq"))
    shared = genome_windows(blocks, block_size).select("contig", "block", F.lit(None).cast("long").alias("_last"), "wstart", "wseq")
    windows = shared.union(own).toDF("_wc", "_wf", "_wl", "_ws", "_wseq")
    j = keyed.join(windows, (F.col("contig") == F.col("_wc")) & (F.col("_first") == F.col("_wf")) & F.col("_last").eqNullSafe(F.col("_wl")), "left")
    text = F.substring("_wseq", (start - F.col("_ws") + 1).cast("int"), (end - start + 1).cast("int"))
    return j.withColumn(name, text).select(*rows.columns, name)


def fasta_text_lines(spark, path: str) -> DataFrame:
    """Numbered lines of a FASTA text file, for :func:`read_fasta`."""
    from readframe.sources.text import read_numbered_lines

    return read_numbered_lines(spark, path).select("line_no", "line")
