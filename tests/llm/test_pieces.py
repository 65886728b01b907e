"""Encoding in pieces against the sentencepiece library's own ids, spans and texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from readframe.llm import queries
from readframe.llm.pieces import PieceEncoder, encode_texts
from readframe.llm.queries import tokenizer_file
from readframe.sources.tables import table
from tests.conftest import data_dir

MODEL = "piece_bpe_32k.model"
STRANGE = ["", " ", "  a  ", "a ▁ b", "漢字 é\0 <s> </s> <0x41>", "😀😀 x", " " * 300 + "a", "\n\t\r\n"]


def library_spans(library: SentencePieceProcessor, text: str) -> tuple[list[int], list[int]]:
    pieces = library.encode(text, out_type="proto").pieces
    return [p.id for p in pieces], [p.begin for p in pieces] + [pieces[-1].end if pieces else 0]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(tokenizer_file(MODEL), "rb") as f:
        return f.read()


def check(encoder: PieceEncoder, library: SentencePieceProcessor, texts: list[str]) -> None:
    encoded = encoder.encode(texts)
    for text, (ids, bounds) in zip(texts, encoded, strict=True):
        assert (ids.tolist(), bounds.tolist()) == library_spans(library, text), text
    assert encoder.decode([ids for ids, _ in encoded]) == [library.decode(library.encode(t)) for t in texts]


@pytest.mark.parametrize("chunk_chars", [40, 1 << 16])
def test_whole_texts_give_the_library_pieces(spark, model, chunk_chars):
    texts = STRANGE + [r.text or "" for r in table(spark, data_dir("sf0.001"), "documents").collect()]
    check(PieceEncoder(model, chunk_chars), SentencePieceProcessor(model_proto=model), texts)


@pytest.mark.parametrize("in_bytes", [True, False])
@pytest.mark.parametrize("joins_blanks", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps_lead_back_to_the_source(model, rule, joins_blanks, in_bytes):
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = joins_blanks
    if not in_bytes:
        spec.trainer_spec.byte_fallback = False
        for p in spec.pieces:
            p.type = p.NORMAL if p.type == p.BYTE else p.type
    changed = spec.SerializeToString()
    rng = random.Random(3)
    letters = ["a", "B", " ", "  ", "é", "é", "Å", "ﬁ", "①", "ｶﾞ", "漢", "\t", "\n", "　", "ß", "ﷺ", "½", "​", "﻿"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(400)]
    check(PieceEncoder(changed), SentencePieceProcessor(model_proto=changed), texts)


def test_odd_documents_are_encoded(odd_docs, no_docs, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = encode_texts(odd_docs, tokenizer_file(MODEL), add_end=True).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    expected = [(i, [*library.encode(t), library.eos_id()], library.decode(library.encode(t))) for i, t in texts]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in rows), key=repr) == sorted(expected, key=repr)
    assert all(len(r.bounds) == len(r.ids) + 1 for r in rows)
    assert encode_texts(no_docs, tokenizer_file(MODEL)).count() == 0


def test_digests_are_those_of_ids_and_text(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    docs = {r.doc_id: r.text or "" for r in table(spark, data_dir("sf0.001"), "documents").collect()}
    rows = queries.documents_in_pieces(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = [*library.encode(docs[r.doc_id]), library.eos_id()]
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
