"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from readframe.llm import phrases
from readframe.llm.phrases import collocations
from readframe.sources.tables import table
from tests.conftest import data_dir


def plain_collocations(docs: list[tuple[str | None, str | None]], min_count: int, top: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in frequent.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[part] = max(inside[part], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize(("min_count", "top"), [(5, 2000), (30, 20)])
def test_documents_give_the_phrases_of_a_full_count(spark, min_count, top):
    docs = table(spark, data_dir("sf0.001"), "documents")
    rows = collocations(docs, min_count=min_count, top=top).collect()
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], min_count, top)
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 20


def test_phrases_end_at_punctuation_and_count_by_language(spark):
    rng = random.Random(2)
    marks = [" ", " ", "  ", "\t", ", ", ".", "\n", " \x0b ", "\r\n", "\x00 ", "　"]
    docs = [(rng.choice(["en", None, "fr"]), "".join(rng.choice(["New", "york", "CITY", "É", "é", "of"]) + rng.choice(marks) for _ in range(rng.randrange(60)))) for _ in range(120)]
    docs += [("en", None), (None, ""), ("en", " \t .. "), ("en", "new york city"), ("en", "new york city")]
    rows = collocations(spark.createDataFrame(docs, "lang string, text string").repartition(5), min_count=4).collect()
    assert {tuple(r) for r in rows} == plain_collocations(docs, 4, 2000)


def test_odd_documents_have_phrases(odd_docs, no_docs):
    rows = collocations(odd_docs.withColumn("phrase", F.lit("x")), min_count=2)
    assert {tuple(r) for r in rows.collect()} == plain_collocations([(r.lang, r.text) for r in odd_docs.collect()], 2, 2000)
    assert collocations(no_docs).count() == 0


def test_rows_of_packed_counts_grow_with_the_corpus_not_its_square(spark):
    texts = [("en", " ".join(f"w{i * j % 9973}" for j in range(1, 3000))) for i in range(1, 33)]
    few, many = (spark.createDataFrame(some, "lang string, text string").repartition(len(some)) for some in (texts[:4], texts))
    rows = [phrases._packed_counts(some, 4, None, None, 30).count() for some in (few, many)]
    assert 0 < rows[1] <= phrases.RANGES * len(texts) and rows[1] < 8.5 * rows[0]


def test_divided_ranges_give_the_same_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGES", 4)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 1 << 13)
    docs = table(spark, data_dir("sf0.001"), "documents").limit(200).select("text", F.when(F.col("lang") != "en", F.concat("lang", F.lit("\t%\n"))).otherwise("en").alias("lang"))
    docs = spark.createDataFrame(docs.collect(), docs.schema).repartition(3)
    rows = collocations(docs, min_count=5).collect()
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], 5, 2000)
    assert {tuple(r) for r in rows} == expected and len(expected) > 20
