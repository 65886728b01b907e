"""Reads taken apart into bases: rows of every kind of CIGAR, and no join of single bases."""

from readframe.operators.bases import attach_reference, base_covariates, explode_bases

SCHEMA = "sample string, read_group string, qname string, flag int, mapq int, contig string, pos long, cigar string, seq string, qual string"
GENOME = "ACGTACGTAC"


def _reads(spark, *rows):
    return spark.createDataFrame([("s", "g", f"r{i}", flag, 60, "c", pos, cigar, seq, qual) for i, (flag, pos, cigar, seq, qual) in enumerate(rows)], SCHEMA)


def _blocks(spark):
    return spark.createDataFrame([("c", 1, GENOME)], "contig string, start long, seq string")


def test_every_operation_gives_its_rows(spark):
    reads = _reads(spark, (0, 1, "1S2M1I1=2D1X", "TACGGA", "!#%')"))
    rows = explode_bases(reads, keep=["qname"]).orderBy("read_offset", "op").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 1, "M", "A", 2, 1, False), (2, 2, "M", "C", 4, 1, True), (2, 3, "I", "G", 6, 1, False),
        (3, 4, "M", "G", 8, 1, True), (4, 5, "D", None, None, 2, False), (6, 5, "M", "A", None, 1, False),
    ]


def test_covariates_follow_the_strand(spark):
    reads = _reads(spark, (0, 1, "3M", "ACN", "III"), (16, 1, "3M", "ACG", "III"))
    rows = base_covariates(reads).orderBy("qname", "pos").select("position", "dinuc").collect()
    assert [tuple(r) for r in rows] == [(0, "NN"), (1, "AC"), (2, "CN"), (2, "GT"), (1, "CG"), (0, "NN")]


def test_reads_rather_than_bases_meet_the_genome(spark):
    with_ref = attach_reference(_reads(spark, (0, 8, "2M1D2M", "TATT", "IIII")), _blocks(spark))
    assert sorted((r.pos, r.op, r.ref) for r in with_ref.collect() if r.ref) == [(8, "M", "T"), (9, "M", "A"), (10, "D", "C")]
    plan = with_ref._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")
