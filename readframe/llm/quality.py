"""A quality classifier that needs no labels.

Simple heuristics vote on each text: good, bad, or no opinion. They overlap and err,
so expectation-maximisation estimates from their agreements over all documents how
far each can be trusted, and with that how likely a text with given votes is good.
These posteriors then serve as labels: a linear scorer over hashed words and word shapes
learns them from a bounded sample and judges every text. The heuristics see shapes alone,
so the words tell it something new where the votes are unclear.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

# The scorer learns from about this many documents, picked by hash.
FIT_ROWS = 8192
# Hash buckets of word shapes, and behind them those of words.
BUCKETS, WORD_BUCKETS = 1 << 16, 1 << 18
THRESHOLD = 0.5
# Number of different words that shapes are remembered of in a task.
REMEMBERED = 1 << 17

# Heuristics by name: a text is bad if more than a fifth of its words are like this,
# and good if less than a twentieth are.
VOTERS = ("capitals", "exclaimed", "odd signs", "doubled signs", "no letters", "repeated at once", "repeated soon")
BAD_ABOVE, GOOD_BELOW = 0.2, 0.05
DOUBLED_SIGN = re.compile(r"([^\w\s.-])\1")
USUAL_MARKS = set(".,;:?!'\"()-’“”«»¿¡…–—/")
# Shares that aren't those of a shape. Shapes of such words are written otherwise: a digit as 0, a sign after a blank.
OWN_SHARES = ("2", "=", "~")


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """The input with ``quality``, from 0 to 1, and ``keep``, whether it reaches one half.

    A text that is null or has no word gets 0 and isn't kept. Repeated rows are
    scored alike. Input columns with the names of new ones are replaced. The
    scorer learns from about ``fit_rows`` documents; votes are counted over all.
    """
    docs = docs.drop("quality", "keep")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")

    def voted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shapes = WordShapes()
        seen: Counter = Counter()
        for batch in batches:
            seen.update(votes(shapes.shares(t)) for t in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_pydict({"votes": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    patterns = texts.select("text").mapInArrow(voted, "votes string, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    weights = _fitted(texts, good_by_votes({row.votes: row.n for row in patterns}), fit_rows)

    columns, at = docs.columns, docs.columns.index(text_col)

    def scored(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shapes = WordShapes()
        for batch in batches:
            described = (shapes.described(t or "") for t in batch.column(at).to_pylist())
            quality = np.array([probability(hashed(s, words), weights) if s else 0.0 for s, words in described])
            new = [pa.array(quality), pa.array(quality >= THRESHOLD)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*columns, "quality", "keep"])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("quality", DoubleType()), StructField("keep", BooleanType())]))


def _fitted(texts: DataFrame, good: dict[str, float], fit_rows: int) -> dict[int, float]:
    """The scorer's weights, learned from a sample that depends on ids and texts alone; repeated rows are one."""

    def described(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shapes = WordShapes()
        for batch in batches:
            keys, texts = (column.to_pylist() for column in batch.columns)
            rows = [(key, s, hashed(s, words)) for key, (s, words) in zip(keys, map(shapes.described, texts), strict=True) if s]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array([key for key, _, _ in rows], pa.int64()),
                    "buckets": pa.array([list(x) for _, _, x in rows], pa.list_(pa.int32())),
                    "shares": pa.array([list(x.values()) for _, _, x in rows], pa.list_(pa.float64())),
                    "good": pa.array([good[votes(s)] for _, s, _ in rows], pa.float64()),
                }
            )

    rows = max(texts.count(), 1)
    key = F.xxhash64("id", "text")
    picked = texts.where(F.pmod(key, F.lit(1 << 30)) < int(min(1.0, fit_rows / rows) * (1 << 30)))
    sample = picked.select(key.alias("key"), "text").dropDuplicates(["key"]).mapInArrow(described, "key long, buckets array<int>, shares array<double>, good double")
    sample = sample.toArrow().sort_by("key").combine_chunks()  # the same weights in whatever order rows arrive
    buckets, shares = (sample[c].combine_chunks() for c in ("buckets", "shares"))
    return fit(buckets.value_lengths().to_numpy(), buckets.flatten().to_numpy(), shares.flatten().to_numpy(), sample["good"].to_numpy())


class WordShapes:
    """Shares of a text's words by shape: which kinds of characters they have, in order."""

    def __init__(self) -> None:
        self._known: dict[str, str] = {}

    def shares(self, text: str) -> dict[str, float]:
        """Shares by shape, and of doubled signs (2) and of words that repeat the last one (=) or one of the last eight (~)."""
        return self._shares(text, words := text.split(), Counter(words))

    def described(self, text: str) -> tuple[dict[str, float], dict[int, float]]:
        """:meth:`shares`, and the words' own shares by hash bucket, whatever their case and signs."""
        words = text.split()
        seen = Counter(words)
        by_bucket: dict[int, float] = {}
        for word, n in seen.items():
            plain = word if word.isalnum() else "".join(filter(str.isalnum, word))
            bucket = BUCKETS + crc32(plain.lower().encode()) % WORD_BUCKETS
            by_bucket[bucket] = by_bucket.get(bucket, 0) + n / len(words)
        return self._shares(text, words, seen), by_bucket

    def _shares(self, text: str, words: list[str], seen: Counter) -> dict[str, float]:
        if not words:
            return {}
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        counts: dict[str, int] = {}
        for word, n in seen.items():
            shape = known.get(word)
            if shape is None:
                shape = known[word] = "".join(dict.fromkeys(map(_kind, word)))
            counts[shape] = counts.get(shape, 0) + n
        numbers = np.fromiter(map(hash, words), np.int64, len(words))
        same = np.zeros(len(words), bool)
        for back in range(1, 9):
            same[back:] |= numbers[back:] == numbers[:-back]
            if back == 1:
                counts["="] = int(same.sum())
        counts["~"] = int(same.sum())
        counts["2"] = len(DOUBLED_SIGN.findall(text))
        return {shape: n / len(words) for shape, n in counts.items()}


def _kind(c: str) -> str:
    return "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else " " + c


def votes(shares: dict[str, float]) -> str:
    """Each heuristic's vote: + good, - bad, or a blank."""
    if not shares:
        return " " * len(VOTERS)
    shapes = {s: n for s, n in shares.items() if s not in OWN_SHARES}

    def share(like: Callable[[set[str]], object]) -> float:
        return sum(n for s, n in shapes.items() if like(set(s) - {" "}))

    bad = (
        share(lambda s: "A" in s and "a" not in s),
        share(lambda s: "!" in s),
        share(lambda s: s - USUAL_MARKS - {"A", "a", "0"}),
        shares["2"],
        share(lambda s: not s & {"A", "a", "0"}),
        shares["="],
        # Function words recur in any text, so half of the words may.
        shares["~"] - 0.3,
    )
    return "".join("-" if x > BAD_ABOVE else "+" if x < GOOD_BELOW else " " for x in bad)


def good_by_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good text for each set of votes, by expectation-maximisation.

    A text is good or bad; given which, heuristics vote independently. To begin
    with, most texts are held to be good, and a bad vote to be rare for those. A
    few made-up votes of that kind keep the two classes apart where all agree.
    """
    patterns = list(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    says_bad, says_good = (np.array([[v == mark for v in p] for p in patterns], float) for mark in "-+")
    share, error, catch = 0.9, np.full(len(VOTERS), 0.02), np.full(len(VOTERS), 0.5)
    for _ in range(rounds):
        good = np.log(share) + says_bad @ np.log(error) + says_good @ np.log(1 - error)
        bad = np.log(1 - share) + says_bad @ np.log(catch) + says_good @ np.log(1 - catch)
        posterior = _sigmoid(good - bad)
        for_good, for_bad = n * posterior, n * (1 - posterior)
        share = (for_good.sum() + 9) / (n.sum() + 10)
        error = (for_good @ says_bad + 1) / (for_good @ (says_bad + says_good) + 50)
        catch = (for_bad @ says_bad + 1) / (for_bad @ (says_bad + says_good) + 2)
    return dict(zip(patterns, posterior.tolist(), strict=True))


def hashed(shares: dict[str, float], words: dict[int, float]) -> dict[int, float]:
    """Shares of shapes added up by hash bucket, and those of words; bucket 0 is always 1."""
    x = {0: 1.0, **words}
    for shape, share in shares.items():
        if share:
            bucket = 1 + crc32(shape.encode()) % (BUCKETS - 1)
            x[bucket] = x.get(bucket, 0.0) + share
    return x


def probability(x: dict[int, float], weights: dict[int, float]) -> float:
    """That a text with these shares by bucket is good; buckets without a weight say nothing."""
    return float(_sigmoid(sum(weights.get(bucket, 0.0) * share for bucket, share in x.items())))


def fit(sizes: np.ndarray, buckets: np.ndarray, share: np.ndarray, good: np.ndarray, penalty: float = 0.01, rounds: int = 25) -> dict[int, float]:
    """Weights by bucket of a logistic regression on probabilities, by Newton's method.

    Row after row, ``sizes`` tells how many of ``buckets`` and ``share`` are its own.
    Each step is solved by conjugate gradients. They only take products with the
    rows' shares, so memory follows the number of shares, not that of buckets.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    buckets, column = np.unique(buckets, return_inverse=True)

    def by_row(v: np.ndarray) -> np.ndarray:
        return np.bincount(row, share * v[column], len(sizes))

    def by_bucket(v: np.ndarray) -> np.ndarray:
        return np.bincount(column, share * v[row], len(buckets))

    weights = np.zeros(len(buckets))
    for _ in range(rounds if len(sizes) else 0):
        p = _sigmoid(by_row(weights))
        curve = p * (1 - p)
        diagonal = np.bincount(column, share**2 * curve[row], len(buckets)) + penalty
        step = _solved(lambda v, curve=curve: by_bucket(curve * by_row(v)) + penalty * v, diagonal, by_bucket(good - p) - penalty * weights)
        weights += step / max(1.0, np.abs(step).max() / 10)
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(buckets.tolist(), weights.tolist(), strict=True))


def _solved(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray, steps: int = 1000) -> np.ndarray:
    """The vector whose ``product`` is ``right``, by conjugate gradients scaled by the diagonal."""
    x, rest = np.zeros(len(right)), right.copy()
    way = scaled = rest / diagonal
    size, enough = rest @ scaled, 1e-6 * (rest @ scaled)
    for _ in range(steps):
        if size <= enough:
            break
        turned = product(way)
        length = size / (way @ turned)
        x += length * way
        rest -= length * turned
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return x


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
