"""Alleles in standard form: known sites and cohort frequencies of called alleles.

The same insertion or deletion can be written at any place of a repeat. Its standard
form lies as far left as the genome allows and is as short as possible, so that two
ways of writing one change become equal.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readframe.functions.joins import join_on
from readframe.sources.fasta import with_genome_text
from readframe.sources.vcf import read_vcf
from readframe.workspace import ship_by_value, stored

ship_by_value(__name__)

# Genome bases looked at to the left of an allele at first; more where a repeat goes on.
CONTEXT = 64
NORM = ["norm_pos", "norm_ref", "norm_alt"]
_FORM = T.StructType([T.StructField("pos", T.LongType()), T.StructField("ref", T.StringType()), T.StructField("alt", T.StringType()), T.StructField("whole", T.BooleanType())])


def shifted_left(pos: int, ref: str, alt: str, before: str) -> tuple[int, str, str, bool]:
    """An allele's leftmost shortest form, given the genome right before it.

    The last value is False if the form may lie further left than ``before``
    shows: at its start, with more genome to come.
    """
    while ref and alt and ref[-1] == alt[-1] and (min(len(ref), len(alt)) > 1 or before):
        ref, alt = ref[:-1], alt[:-1]
        if not ref or not alt:
            pos, ref, alt, before = pos - 1, before[-1] + ref, before[-1] + alt, before[:-1]
    whole = bool(before) or pos == 1 or ref[-1] != alt[-1]
    while min(len(ref), len(alt)) > 1 and ref[0] == alt[0]:
        pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt, whole


@F.pandas_udf(_FORM)
def _form(pos: pd.Series, ref: pd.Series, alt: pd.Series, genome: pd.Series, start: pd.Series) -> pd.DataFrame:
    out = []
    for p, r, a, g, s in zip(pos, ref, alt, genome, start, strict=True):
        r, a, before = r.upper(), a.upper(), (g or "")[: p - s]
        real = g is not None and g[p - s :] == r and r and a and r != a and not set(a) - set("ACGTN")
        out.append(shifted_left(p, r, a, before) if real else (p, r, a, True))
    return pd.DataFrame(out, columns=["pos", "ref", "alt", "whole"])


def with_standard_form(rows: DataFrame, blocks: DataFrame, allele: str = "allele") -> DataFrame:
    """Add ``norm_pos``, ``norm_ref`` and ``norm_alt`` for the change from ``ref`` to ``allele``.

    An allele whose ``ref`` disagrees with the genome, whose contig isn't in it, or
    that isn't made of bases keeps its own form in upper case.
    """
    key = ["contig", "pos", "ref", allele]
    todo, done, context = rows.select(*key).distinct(), None, CONTEXT
    while True:
        start = F.greatest(F.col("pos") - context, F.lit(1))
        text = with_genome_text(todo, blocks, start, F.col("pos") + F.length("ref") - 1, "_text")
        formed = stored(text.select(*key, _form("pos", "ref", allele, "_text", start).alias("_f")))
        whole = formed.where("_f.whole")
        done = whole if done is None else done.union(whole)
        todo = formed.where("not _f.whole").select(*key)
        if todo.isEmpty():
            break
        context *= 16
    forms = done.select(*key, *(F.col("_f")[a].alias(b) for a, b in zip(("pos", "ref", "alt"), NORM, strict=True)))
    return join_on(rows, forms, key)


def split_alleles(calls: DataFrame) -> DataFrame:
    """One row per allele of ``alt``, with ``allele_index`` from 1 and ``allele``."""
    rows = calls.select("*", F.posexplode(F.split("alt", ",")).alias("_i", "allele"))
    return rows.withColumn("allele_index", (F.col("_i") + 1).cast("int")).drop("_i")


def annotate_known_calls(calls: DataFrame, known_variants: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each called allele with its known site's least id and greatest population frequency."""
    called = with_standard_form(split_alleles(calls.select("sample", "contig", "pos", "ref", "alt", "qual", "genotype")), blocks)
    sites = with_standard_form(read_vcf(known_variants), blocks, "alt")
    frequency = F.get(F.split(F.col("info")["AF"], ","), F.col("allele_index") - 1).try_cast("double")
    known = sites.groupBy("contig", *NORM).agg(F.min("id").alias("known_id"), F.max(frequency).alias("known_af"), F.lit(True).alias("known"))
    found = join_on(called, known, ["contig", *NORM], "left")
    return found.select(
        "sample", "contig", "pos", "ref", "alt", "qual", "genotype", "allele_index", *NORM,
        F.coalesce("known", F.lit(False)).alias("known"), "known_id", "known_af",
    )


def allele_copies(genotype: Column, allele_index: Column) -> Column:
    """How often an allele's number stands in the GT part of a genotype."""
    numbers = F.split(F.get(F.split(genotype, ":"), F.lit(0)), "[/|]")
    return F.size(F.filter(numbers, lambda x: x == allele_index.cast("string")))


def cohort_allele_frequencies(kept_calls: DataFrame, samples: int, blocks: DataFrame) -> DataFrame:
    """Alleles of all samples with their carriers and frequency among ``samples`` diploid ones."""
    rows = with_standard_form(split_alleles(kept_calls.select("sample", "contig", "pos", "ref", "alt", "genotype")), blocks)
    rows = rows.withColumn("_copies", F.coalesce(allele_copies(F.col("genotype"), F.col("allele_index")), F.lit(0)))
    allele = ["contig", *NORM]
    per_sample = rows.groupBy("sample", *allele).agg(F.max("_copies").alias("n")).where("n > 0")
    counts = per_sample.groupBy(*allele).agg(
        F.count("*").alias("carriers"), F.count(F.when(F.col("n") >= 2, 1)).alias("hom_alt"), F.sum("n").cast("long").alias("allele_count")
    )
    return counts.select(
        "contig", F.col("norm_pos").alias("pos"), F.col("norm_ref").alias("ref"), F.col("norm_alt").alias("alt"), "carriers", "hom_alt", "allele_count",
        F.lit(samples).cast("long").alias("samples"), (F.col("allele_count") / (2 * samples)).alias("allele_freq"),
    )
