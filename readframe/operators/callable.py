"""Where in the genome a subject's genotype can be called, and why not elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readframe.functions.joins import join_on
from readframe.operators.coverage import depth
from readframe.operators.genotype import BASES, SITE, genotype_likelihoods, site_reference
from readframe.sources.fasta import DEFAULT_BLOCK_SIZE


def callable_regions(aln: DataFrame, samples: DataFrame, blocks: DataFrame, contigs: DataFrame, min_depth: int = 4, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The genome of each of ``samples`` cut into runs of one state: ``(sample, contig, start, end, state)``.

    A base is ``no_reference`` where the genome has none of A, C, G and T, ``callable``
    with ``min_depth`` bases that the genotyper takes, ``low_depth`` with fewer,
    ``poor_reads`` where only reads lie that it leaves out, and else ``uncovered``. A
    sample's rows cover every base once. Covered bases are joined to runs within blocks of
    the genome, so only runs are ordered over whole contigs.
    """
    taken = genotype_likelihoods(aln, blocks, block_size).select(*SITE, "dp")
    covered = join_on(depth(aln.where(F.col("sample").isNotNull())).select(*SITE), taken, SITE, "left", null_safe=False)
    state = F.when(F.col("dp") >= min_depth, "callable").when(F.col("dp") >= 1, "low_depth").otherwise("poor_reads")
    covered = site_reference(covered.withColumn("state", state), blocks, block_size).where(F.col("ref").isin(BASES))
    runs = _runs(covered.join(samples, "sample", "left_semi"), ["sample"], block_size)

    unknown = blocks.where(F.col("seq").rlike("[^ACGT]")).select("contig", "start", F.posexplode(F.split("seq", "")).alias("i", "base"))
    unknown = unknown.where(~F.col("base").isin(*BASES, "")).select("contig", (F.col("start") + F.col("i")).alias("pos"), F.lit("no_reference").alias("state"))
    # These runs are the same for all samples, and few.
    gaps = _runs(unknown, [], block_size).crossJoin(samples)
    # A last run beyond each contig's end closes what is open there.
    ends = contigs.where("length > 0").crossJoin(samples).select("sample", "contig", (F.col("length") + 1).alias("start"), (F.col("length") + 1).alias("end"), F.lit(None).cast("string").alias("state"))

    along = Window.partitionBy("sample", "contig").orderBy("start")
    ordered = runs.unionByName(gaps).unionByName(ends).withColumn("open", F.coalesce(F.lag("end").over(along), F.lit(0)) + 1)
    uncovered = F.struct(F.col("open").alias("start"), (F.col("start") - 1).alias("end"), F.lit("uncovered").alias("state"))
    own = F.struct("start", "end", "state")
    whole = ordered.select("sample", "contig", F.inline(F.when(F.col("open") < F.col("start"), F.array(uncovered, own)).otherwise(F.array(own))))
    # Runs that end with their block may go on in the next.
    begins = whole.withColumn("begins", ~F.col("state").eqNullSafe(F.lag("state").over(along))).withColumn("run", F.sum(F.col("begins").cast("int")).over(along))
    joined = begins.where(F.col("state").isNotNull()).groupBy("sample", "contig", "run", "state").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.select("sample", "contig", F.col("start").cast("long"), F.col("end").cast("long"), "state")


def _runs(places: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Neighbouring places in one state, as runs within a block."""
    block = F.floor((F.col("pos") - 1) / block_size)
    same = Window.partitionBy(*keys, "contig", "block", "state").orderBy("pos")
    numbered = places.withColumn("block", block).withColumn("run", F.col("pos") - F.row_number().over(same))
    return numbered.groupBy(*keys, "contig", "block", "state", "run").agg(F.min("pos").alias("start"), F.max("pos").alias("end")).select(*keys, "contig", "start", "end", "state")
