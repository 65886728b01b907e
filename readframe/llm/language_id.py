"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text in one pass: tasks add up
their own counts before anything is shuffled. The counts become a matrix of log
probabilities, one row for each language, whose size is fixed by the number of
hash buckets and languages. It is broadcast, and each batch of texts is scored
with numpy by adding up the matrix entries of the n-grams that occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKET_BITS = 15
NGRAM_LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
# Characters that one numpy step works on; it bounds memory, not what is read.
BLOCK_CHARS = 1 << 18


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    lengths: tuple[int, ...] = NGRAM_LENGTHS,
    bucket_bits: int = BUCKET_BITS,
) -> tuple[list[str], np.ndarray]:
    """Languages in name order and their log probabilities, one row each.

    The last column holds the languages' log priors. Rows with a null text or
    language teach nothing; an empty table gives no languages.
    """

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in (0, 1))
            for lang in set(langs):
                own = sums.setdefault(lang, np.zeros((1 << bucket_bits) + 1, np.int64))
                mine = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                own[-1] += len(mine)
                for _, buckets in ngram_buckets(mine, lengths, bucket_bits):
                    own[:-1] += np.bincount(buckets, minlength=1 << bucket_bits)
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype("int32"), "n": own[used]})

    rows = labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).dropna()
    found = (
        rows.mapInArrow(counted, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("ns"))
        .orderBy("lang")
        .collect()
    )
    counts = np.zeros((len(found), (1 << bucket_bits) + 1))
    for own, row in zip(counts, found, strict=True):
        own[row.buckets] = row.ns
    grams = counts[:, :-1] + 1.0
    logs = np.log(grams / grams.sum(axis=1, keepdims=True))
    priors = np.log(counts[:, -1:] / max(counts[:, -1].sum(), 1))
    return [row.lang for row in found], np.hstack([logs, priors])


def predict(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
    lengths: tuple[int, ...] = NGRAM_LENGTHS,
) -> DataFrame:
    """Per row: its id, ``lang_pred`` and ``score``, the language's posterior probability.

    A text that is null or has no letter, and every text under a model without
    languages, gets ``und`` and a score of 0. Ties go to the first language by
    name. Repeated rows and null ids give a row each.
    """
    langs, matrix = model
    bucket_bits = (matrix.shape[1] - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def scored(batches: Iterator) -> Iterator:
        import pyarrow as pa

        logs = shared.value
        for batch in batches:
            ids, texts, lettered = batch.columns
            known = lettered.to_numpy(zero_copy_only=False).astype(bool)
            names, best = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if langs and known.any():
                some = texts.filter(pa.array(known)).to_pylist()
                total = np.tile(logs[:, -1:], (1, len(some)))
                for doc, buckets in ngram_buckets(some, lengths, bucket_bits):
                    for own, row in zip(total, logs, strict=True):
                        own += np.bincount(doc, weights=row[buckets], minlength=len(some))
                share = np.exp(total - total.max(axis=0))
                names[known] = np.array(langs, object)[share.argmax(axis=0)]
                best[known] = share.max(axis=0) / share.sum(axis=0)
            yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(best)], names=[id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("lettered", has_letter(F.col("text")))
    schema = StructType([StructField(id_col, rows.schema[0].dataType), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(scored, schema)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def ngram_buckets(texts: list[str], lengths: tuple[int, ...], bucket_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash bucket of every n-gram of the lower-cased texts, in blocks.

    Each text is set between two line feeds, so n-grams see its ends and none
    crosses into another text.
    """
    for doc, chars, starts in _char_blocks(texts, max(lengths) - 1):
        hashed = np.zeros(len(chars) + 1, np.uint64)
        for n in range(1, max(lengths) + 1):
            # hashed[i] covers the n characters from i on.
            hashed = hashed[:-1] * np.uint64(0x100000001B3) + chars[n - 1 :]
            if n in lengths:
                keep = starts[: len(hashed)] & (doc[: len(hashed)] == doc[n - 1 :])
                mixed = (hashed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bucket_bits)
                yield doc[: len(hashed)][keep], mixed[keep].astype(np.int64)


def _char_blocks(texts: list[str], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, character and whether an n-gram is to start there, for about BLOCK_CHARS at a time.

    A long text is cut into slices. Each repeats the first characters of the next
    one, where n-grams end but none starts.
    """
    slices, size = [], 0
    for i, text in enumerate(texts):
        own = np.frombuffer(f"\n{text.lower()}\n".encode("utf-32-le"), "<u4")
        for at in range(0, len(own), BLOCK_CHARS):
            chars = own[at : at + BLOCK_CHARS + overlap]
            starts = np.ones(len(chars), bool)
            if at + BLOCK_CHARS < len(own):
                starts[BLOCK_CHARS:] = False
            slices.append((np.full(len(chars), i), chars.astype(np.uint64), starts))
            size += len(chars)
            if size >= BLOCK_CHARS:
                yield tuple(map(np.concatenate, zip(*slices, strict=True)))
                slices, size = [], 0
    if slices:
        yield tuple(map(np.concatenate, zip(*slices, strict=True)))
