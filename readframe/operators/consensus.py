"""Each subject's own genome: the reference with its homozygous calls put in.

Calls are laid on the genome's blocks, so a contig is rewritten in parallel. Only
the blocks' new lengths, not their text, are added up along a contig to find where
each block's text begins; the text is then cut into lines of the FASTA file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readframe.sources.fasta import DEFAULT_BLOCK_SIZE, with_genome_text
from readframe.workspace import stored

LINE_BASES = 60


def applicable_changes(calls: DataFrame, blocks: DataFrame) -> DataFrame:
    """``sample, contig, pos, end, allele`` of the calls to apply: certain of one alternate allele, and apart.

    Calls whose ``ref`` isn't the genome's, or whose allele isn't made of bases,
    are left out. Of calls that overlap, the first by position stays, then the
    one of higher quality.
    """
    named = F.array_distinct(F.split(F.split("genotype", ":")[0], "[/|]"))
    number = F.when(F.size(named) == 1, named[0].try_cast("int"))
    allele = F.when(number > 0, F.get(F.split("alt", ","), number - 1))
    certain = calls.withColumn("allele", F.upper(allele)).where(F.col("allele").rlike("^[ACGTN]+$") & (F.length("ref") > 0))
    end = F.col("pos") + F.length("ref") - 1
    real = with_genome_text(certain.withColumn("end", end), blocks, F.col("pos"), F.col("end"), "_text").where(F.upper("ref") == F.upper("_text"))

    # Calls that overlap, also through others, form a cluster; clusters are decided apart.
    order = [F.col("pos"), F.desc_nulls_last("qual"), F.col("ref"), F.col("alt"), F.col("allele")]
    along = Window.partitionBy("sample", "contig").orderBy(*order)
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = real.withColumn("place", F.row_number().over(along)).withColumn("begins", F.when(before.isNull() | (F.col("pos") > before), F.col("place")))
    clusters = begins.withColumn("cluster", F.max("begins").over(Window.partitionBy("sample", "contig").orderBy("place")))
    change = F.struct("place", "pos", "end", "allele")
    clusters = clusters.groupBy("sample", "contig", "cluster").agg(F.array_sort(F.collect_list(change)).alias("changes"))

    def apart(kept: Column, c: Column) -> Column:
        return F.when((F.size(kept) > 0) & (c["pos"] <= F.element_at(kept, -1)["end"]), kept).otherwise(F.concat(kept, F.array(c)))

    # The first of a cluster always stays.
    kept = F.aggregate(F.slice("changes", 2, F.size("changes")), F.slice("changes", 1, 1), apart)
    return clusters.select("sample", "contig", F.explode(kept).alias("c")).select("sample", "contig", "c.pos", "c.end", "c.allele")


def consensus_lines(changes: DataFrame, samples: list[str], blocks: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``sample, contig, line_no, line``: every contig for each of ``samples``, with its changes made.

    Changes of a sample mustn't overlap. Lines have 60 bases, a contig's last one
    may be shorter.
    """
    first, last = (F.floor((F.col(c) - 1) / block_size) for c in ("pos", "end"))
    edits = changes.select("*", first.alias("first"), F.explode(F.sequence(first, last)).alias("block"))
    # A change that goes on in later blocks only takes bases away there.
    edit = F.struct(
        F.greatest("pos", F.col("block") * block_size + 1).alias("pos"), "end", F.when(F.col("block") == F.col("first"), F.col("allele")).otherwise("").alias("allele")
    )
    edits = edits.groupBy("sample", "contig", (F.col("block") * block_size + 1).alias("start")).agg(F.array_sort(F.collect_list(edit)).alias("edits"))
    own = blocks.select("contig", "start", "seq", F.explode(F.lit(samples) if samples else F.array().cast("array<string>")).alias("sample"))
    own = own.join(edits, ["sample", "contig", "start"], "left")

    def made(state: Column, e: Column) -> Column:
        kept = F.substring(F.col("seq"), (state["at"] - F.col("start") + 1).cast("int"), (e["pos"] - state["at"]).cast("int"))
        return F.struct((e["end"] + 1).alias("at"), F.concat(state["text"], kept, e["allele"]).alias("text"))

    def finished(state: Column) -> Column:
        return F.concat(state["text"], F.when(state["at"] < F.col("start") + F.length("seq"), F.substring(F.col("seq"), (state["at"] - F.col("start") + 1).cast("int"), F.length("seq"))).otherwise(""))

    changed = F.aggregate("edits", F.struct(F.col("start").alias("at"), F.lit("").alias("text")), made, finished)
    texts = stored(own.select("sample", "contig", "start", F.coalesce(changed, "seq").alias("text")))

    before = Window.partitionBy("sample", "contig").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    places = texts.select("sample", "contig", "start", F.length("text").alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).where("n > 0")
    lines = F.sequence(F.floor(F.col("offset") / LINE_BASES), F.floor((F.col("offset") + F.col("n") - 1) / LINE_BASES))
    pieces = texts.join(places, ["sample", "contig", "start"]).select("sample", "contig", "text", "offset", F.explode(lines).alias("line"))
    at = F.col("line") * LINE_BASES - F.col("offset")
    part = F.substring("text", (F.greatest(at, F.lit(0)) + 1).cast("int"), (LINE_BASES + F.least(at, F.lit(0))).cast("int"))
    pieces = stored(pieces.select("sample", "contig", (F.col("line") + 1).alias("line_no"), "offset", part.alias("part")))
    # Only lines that lie in several blocks have to be put together.
    whole = pieces.where(F.length("part") == LINE_BASES).select("sample", "contig", "line_no", F.col("part").alias("line"))
    parts = pieces.where(F.length("part") < LINE_BASES).groupBy("sample", "contig", "line_no").agg(F.array_sort(F.collect_list(F.struct("offset", "part"))).alias("p"))
    return whole.union(parts.select("sample", "contig", "line_no", F.array_join("p.part", "")))
