"""readframe: short-read genome analysis as Spark DataFrame jobs.

Paired reads and a reference genome go in; filtered variant calls come out.
Every step is a function from DataFrames to DataFrames built from Spark
joins, aggregates and windows:

* ``readframe.functions`` - column expressions (CIGAR arithmetic, SAM flags,
  Phred qualities, sequence helpers, chromosome groups, ordered ranks).
* ``readframe.sources`` - readers and writers for sample sheets, FASTQ,
  FASTA, SAM, VCF, interval lists, covariate CSV and the Parquet stores.
* ``readframe.operators`` - filters, base walks, coverage, duplicates,
  realignment, recalibration, genotyping, variant filters and alignment.
* ``readframe.plans`` - the jobs: each reads a folder of input tables and
  returns one result DataFrame.
* ``readframe.streaming`` - incremental FASTQ ingest and call filtering.
"""

__version__ = "0.1.0"
