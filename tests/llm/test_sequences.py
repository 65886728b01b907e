"""Mixing, packing, token counts and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from readframe.llm import mixing
from readframe.llm.byte_bpe import TextEncoder
from readframe.llm.line_dedup import remove_shared_blocks
from readframe.llm.packing import pack_documents
from readframe.llm.pseudonyms import pseudonymise
from readframe.llm.queries import tokenizer_file
from readframe.llm.token_counts import TokenCounter, count_tokens
from readframe.sources.tables import table
from tests.conftest import data_dir

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
STRANGE = ["", " ", "a  b", "  a b \n c", "x y", "don't 's <|endoftext|> x", "tab\t b  ", "﻿ a b", "a\n\n b", "١٢ ½ x² 　 漢字", "é" * 40]


def test_numbers_follow_the_poisson_distribution(spark):
    for rate in (0.14, 3.7):
        number = mixing.poisson_number(mixing.poisson_steps(F.lit(rate)), F.xxhash64("id"))
        counts = {r.n: r["count"] / 100_000 for r in spark.range(100_000).select(number.alias("n")).groupBy("n").count().collect()}
        for n in range(6):
            assert counts.get(n, 0) == pytest.approx(math.exp(-rate) * rate**n / math.factorial(n), abs=0.006)


def test_large_rates_do_not_underflow(spark):
    number = mixing.poisson_number(mixing.poisson_steps(F.lit(2000.0)), F.xxhash64("id"))
    assert spark.range(2000).select(F.avg(number)).first()[0] == pytest.approx(2000, abs=6)


def test_tables_of_very_large_rates_are_short(spark):
    rate = spark.range(1).select(mixing.poisson_steps(F.lit(1e5)).alias("table")).cache()
    size, mean = rate.crossJoin(spark.range(200)).select(F.max(F.size("table.steps")), F.avg(mixing.poisson_number(F.col("table"), F.xxhash64("id")))).first()
    assert size < 8000 and mean == pytest.approx(1e5, abs=100)


def test_sources_reach_their_shares(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"))
    for weights, expected in ((None, {"small": 1 / 3, "large": 1 / 3, None: 1 / 3}), ({"small": 3, None: 1, "other": 5}, {"small": 0.75, None: 0.25})):
        mixed = mixing.mix_sources(rows, weights)
        counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
        assert sum(counts.values()) == pytest.approx(30_000, rel=0.03)
        assert {k: v / 30_000 for k, v in counts.items()} == pytest.approx(expected, abs=0.015)
        assert mixed.dropDuplicates(["doc_id", "copy"]).count() == sum(counts.values())


def test_odd_documents_are_mixed(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs, repeat=20)
    assert mixed.columns == [*(c for c in odd_docs.columns if c != "copy"), "copy"]
    assert {r.doc_id for r in mixed.collect()} >= {5, 7, 8, None}
    assert mixing.mix_sources(no_docs).count() == 0


def test_equal_rows_are_decided_one_by_one(spark):
    rows = spark.range(40_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("the same text").alias("text"), F.lit("a").alias("source"))
    counts = [mixing.mix_sources(rows, seed=seed).count() for seed in range(3)]
    assert counts == pytest.approx([40_000] * 3, rel=0.03)


def test_columns_of_any_name_survive(spark):
    names = ["_id", "_source", "_key", "_found", "_text_hash", "_runs", "_place", "row", "key", "number", "steps", "place", "found", "changed", "removed", "copy"]
    docs = spark.createDataFrame([(i, f"A sentence of its own, with number {i}.\nAnd 10.2.3.{i}", "a", *names) for i in range(20)], ["doc_id", "text", "source", *names])
    for out in (mixing.mix_sources(docs, repeat=5), remove_shared_blocks(docs), pseudonymise(docs, "k"), corpus_pipeline.drop_near_duplicates(spark, docs, "")):
        first = out.first()
        assert all(first[c] == c for c in names if c != "copy") and set(docs.columns) <= set(out.columns)


def test_very_long_blanks_are_encoded(spark):
    text = "a" + " " * 1_000_000 + "b"
    (row,) = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_file(BYTE_BPE), max_tokens=1 << 21).collect()
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(tokenizer_file(BYTE_BPE)).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 0]


def test_fast_ids_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    with open(tokenizer_file(BYTE_BPE), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    plain = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    texts = STRANGE + [r.text or "" for r in table(spark, data_dir("sf0.001"), "documents").collect()]
    rng = random.Random(1)
    texts += ["".join(rng.choice("ab é漢 \n\t.'s1-") for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_encode_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    assert encoder.ids("Two  Words").tolist() == Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids


def _unpacked(pieces, max_tokens: int) -> dict:
    """Each document's ids put together again; checks the sequences on the way."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= max_tokens
    return documents, len(sequences)


def test_documents_come_out_of_sequences_whole(spark):
    docs = table(spark, data_dir("sf0.001"), "documents")
    with open(tokenizer_file(BYTE_BPE), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    expected = {r.doc_id: [*encoder.ids(r.text or "").tolist(), 0] for r in docs.collect()}
    documents, sequences = _unpacked(pack_documents(docs, tokenizer_file(BYTE_BPE), max_tokens=512).collect(), 512)
    assert documents.keys() == expected.keys()
    for doc_id, parts in documents.items():
        whole: list[int] = []
        for number, (piece, start, ids) in enumerate(sorted(parts)):
            assert (piece, start) == (number, len(whole))
            whole += ids
        assert whole == expected[doc_id]
        assert len(parts) == -(-len(whole) // 512)
    assert sequences <= 1.02 * sum(map(len, expected.values())) / 512 + 1


def test_copies_of_a_document_are_dealt_over_shards(spark):
    docs = spark.range(800).select(F.lit(1).alias("doc_id"), F.lit("the same ten words again and again and once more").alias("text"))
    pieces = pack_documents(docs, tokenizer_file(BYTE_BPE), shard_bytes=5000).collect()
    shards = Counter(r.sequence_id >> 40 for r in pieces)
    assert len(pieces) == 800 and len(shards) > 4 and max(shards.values()) < 300


def test_odd_documents_are_packed(odd_docs, no_docs):
    pieces = pack_documents(odd_docs, tokenizer_file(BYTE_BPE)).collect()
    documents, _ = _unpacked(pieces, 2048)
    assert documents[2] == documents[3] == [(0, 0, [0])]
    assert len(documents[1]) == 2 and len(documents) == 9
    assert pack_documents(no_docs, tokenizer_file(BYTE_BPE)).count() == 0


def test_spliced_chunks_give_the_whole_text_s_tokens(spark):
    with open(tokenizer_file(PIECES), "rb") as f:
        counter = TokenCounter(f.read(), 500, 16)
    rng = random.Random(4)
    texts = [r.text for r in table(spark, data_dir("sf0.001"), "documents").where("length(text) > 500").limit(60).collect()]
    texts += ["a" * 3000, "ab" * 2000 + " x " * 500, "  " * 900 + "é漢" * 700, " " * 3000, "\n\n a" * 1000]
    texts += ["".join(rng.choice("ab é漢 \n=-!1") for _ in range(5000)) for _ in range(5)]
    for text in texts:
        assert counter.counts([text]) == [len(counter._encoder.encode(text))]


def test_odd_documents_are_counted(odd_docs, no_docs):
    rows = count_tokens(odd_docs, tokenizer_file(PIECES)).collect()
    assert len(rows) == 10
    found = {r.doc_id: r for r in rows}
    assert (found[2].n_bytes, found[2].n_tokens, found[2].over_limit) == (0, 0, False)
    assert found[5].over_limit and found[5].n_bytes > 100_000
    assert count_tokens(no_docs, tokenizer_file(PIECES)).count() == 0


def test_pipeline_runs_on_odd_documents(spark, odd_docs, no_docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for start in (odd_docs.select(columns), no_docs.select(columns)):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        name, pack = corpus_pipeline.STAGES[-1]
        assert pack(spark, docs, "").where("length > 2048").count() == 0


def test_pipeline_keeps_one_of_each_group(spark):
    docs = table(spark, data_dir("sf0.001"), "documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), "").collect()
    assert len({r.doc_id for r in kept}) == len(kept)
    groups = {r.component_id for r in corpus_pipeline.near_duplicates(docs).collect()}
    assert {r.doc_id for r in kept} == groups


def test_documents_without_an_own_id_stay(spark):
    texts = ["one text about the sea and its ships", "quite another about bread, salt and butter", "a third that tells of snow on high mountains"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]), (7, texts[2]), (7, "the fourth has nothing in common with any of them")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([rows[0], *rows[3:]], "doc_id long, text string").collect()))
