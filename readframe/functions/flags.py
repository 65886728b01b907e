"""SAM flag bits as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST = 64
SECOND = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

# Boolean column name for each flag bit, in bit order.
FLAG_COLUMNS = [
    ("is_paired", PAIRED),
    ("is_proper_pair", PROPER_PAIR),
    ("is_unmapped", UNMAPPED),
    ("mate_unmapped", MATE_UNMAPPED),
    ("is_reverse", REVERSE),
    ("mate_reverse", MATE_REVERSE),
    ("is_first", FIRST),
    ("is_second", SECOND),
    ("is_secondary", SECONDARY),
    ("is_qc_fail", QC_FAIL),
    ("is_duplicate", DUPLICATE),
    ("is_supplementary", SUPPLEMENTARY),
]


def flag_col(flag: str | Column = "flag") -> Column:
    return F.col(flag) if isinstance(flag, str) else flag


def any_set(mask: int, flag: str | Column = "flag") -> Column:
    """True when any bit of ``mask`` is set."""
    return (flag_col(flag).bitwiseAND(F.lit(mask))) != 0


def none_set(mask: int, flag: str | Column = "flag") -> Column:
    """True when no bit of ``mask`` is set."""
    return (flag_col(flag).bitwiseAND(F.lit(mask))) == 0


def all_set(mask: int, flag: str | Column = "flag") -> Column:
    return (flag_col(flag).bitwiseAND(F.lit(mask))) == mask


def is_primary(flag: str | Column = "flag") -> Column:
    return none_set(SECONDARY | SUPPLEMENTARY, flag)


def set_bit(mask: int, on: Column, flag: str | Column = "flag") -> Column:
    """Flag with ``mask`` set where ``on`` is true and cleared elsewhere."""
    f = flag_col(flag)
    return F.when(on, f.bitwiseOR(F.lit(mask))).otherwise(f.bitwiseAND(F.lit(~mask & 0xFFFF)))


def decode_flags(aln: DataFrame) -> DataFrame:
    """Add one boolean column per SAM flag bit."""
    return aln.withColumns({name: any_set(bit) for name, bit in FLAG_COLUMNS})
