"""Alignment of two tokenizers against a comparison of all tokens with each other."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from readframe.llm import queries
from readframe.llm.queries import tokenizer_file
from readframe.llm.token_alignment import align_tokens, count_links, lockstep_cuts
from readframe.sources.tables import table
from tests.conftest import data_dir

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_lockstep_finds_every_common_end(stretch):
    rng = np.random.default_rng(4)
    ends = [[np.cumsum(rng.integers(1, 4, n)) for n in rng.integers(0, 40, 60)] for _ in range(2)]
    doc, at_a, at_b = lockstep_cuts(*ends, stretch)
    expected, before = [], [0, 0]
    for i, (a, b) in enumerate(zip(*ends, strict=True)):
        expected += [(i, before[0] + j, before[1] + k) for j, x in enumerate(a) for k, y in enumerate(b) if x == y]
        before = [before[0] + len(a), before[1] + len(b)]
    assert list(zip(doc.tolist(), at_a.tolist(), at_b.tolist(), strict=True)) == expected


def plainly_aligned(texts: dict) -> dict:
    """Every document's row, from token bytes that the libraries give one by one."""
    a_side, b_side = Tokenizer.from_file(tokenizer_file(BPE)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    a_side.encode_special_tokens = True
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    rows, links = {}, Counter()
    for key, text in texts.items():
        encoded = a_side.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            rows[key] = (0, 0, [], "")
            continue
        ends = [{sum(len(x) for _, x in side[: k + 1]): k for k in range(len(side))} for side in (a, b)]
        own, groups, last = [], [], (-1, -1)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            own.append((a[i][0], b[j][0]))
            groups.append(",".join(str(x) for x, _ in a[last[0] + 1 : i + 1]) + "|" + ",".join(str(x) for x, _ in b[last[1] + 1 : j + 1]))
            last = (i, j)
        links.update(own)
        rows[key] = (len(a), len(b), own, ";".join(groups))
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    return {
        k: (n_a, n_b, len(own), len(own), sum(links[x] == top[x[1]] for x in own), sum(links[x] for x in own), groups) for k, (n_a, n_b, own, groups) in rows.items()
    }


def test_documents_are_aligned_as_token_by_token(spark):
    texts = ["", None, "a", " ", "don't 's <|endoftext|> </s>", "a ▁ b", "漢字 é\0 😀", "a  b\n\n c\t", "the theology of there", "the theology of there"]
    texts += [(r.text or "")[:600] for r in table(spark, data_dir("sf0.001"), "documents").limit(60).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = count_links(align_tokens(docs, tokenizer_file(BPE), tokenizer_file(PIECES)).cache()).collect()
    expected = plainly_aligned(dict(enumerate(texts)))
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows} == expected
    assert len(rows) == len(texts)


def test_odd_documents_are_aligned(odd_docs, no_docs):
    aligned = align_tokens(odd_docs, tokenizer_file(BPE), tokenizer_file(PIECES)).cache()
    rows = count_links(aligned).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert {r.doc_id for r in rows if r.n_a == 0} == {2, 3}
    assert count_links(align_tokens(no_docs, tokenizer_file(BPE), tokenizer_file(PIECES))).count() == 0


def test_digests_are_those_of_the_groups(spark):
    docs = table(spark, data_dir("sf0.001"), "documents")
    groups = {r.doc_id: r.groups for r in align_tokens(docs, tokenizer_file(BPE), tokenizer_file(PIECES)).collect()}
    rows = queries.documents_under_two_tokenizers(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.groups_sha256 for r in rows} == {k: g and hashlib.sha256(g.encode()).hexdigest() for k, g in groups.items()}
