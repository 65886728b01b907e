"""Encoding of whole texts by a sentencepiece model, with each piece's place in the text.

A model rewrites a text before it cuts it into pieces: its compiled character map
replaces the longest prefix it knows at each position, and blanks are joined, marked or
added. Here that is done first, and the source of each rewritten character is recorded.
The rewritten text is then encoded as it is, and the pieces' lengths lead back to bytes
of the original text. A long text is encoded in chunks, cut where no piece of the
vocabulary could lie across.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from readframe.llm.batches import parts_by_size

CHUNK_CHARS = 1 << 16
BLANK = "▁"


def encode_texts(docs: DataFrame, model_path: str, add_end: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids``, ``bounds`` and ``decoded``.

    Piece ``i`` stands for the bytes ``bounds[i]`` to ``bounds[i + 1]`` of the UTF-8
    text. Where a character has no piece and is written in bytes, the last of them
    stands for it. With ``add_end`` the model's end id follows the pieces and stands for
    no bytes. ``decoded`` is the text that the ids give back. A null text counts as
    empty. Repeated rows and null ids give a row each; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encoded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def lists(arrays: list[np.ndarray]):
            offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32, copy=False))

        encoder = PieceEncoder(model)
        for batch in batches:
            for part in parts_by_size(batch, 1):
                ids, bounds = zip(*encoder.encode([t or "" for t in part.column(1).to_pylist()], add_end), strict=True)
                columns = [part.column(0), lists(ids), lists(bounds), pa.array(encoder.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "ids", "bounds", "decoded"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    numbers = ArrayType(IntegerType())
    fields = [StructField(id_col, rows.schema[0].dataType), StructField("ids", numbers), StructField("bounds", numbers), StructField("decoded", StringType())]
    return rows.mapInArrow(encoded, StructType(fields))


class PieceEncoder:
    """Encodes and decodes with the sentencepiece model whose file content is given."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self._rewriter = Rewriter(spec)
        self._library = SentencePieceProcessor(model_proto=model)
        rules = spec.normalizer_spec
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self._plain = SentencePieceProcessor(model_proto=spec.SerializeToString())

        self._chunk = chunk_chars
        self._joined = {a + b for p in spec.pieces for a, b in pairwise(p.piece)}
        self._in_bytes = spec.trainer_spec.byte_fallback
        kinds = np.array([p.type for p in spec.pieces])
        self._is_byte = kinds == sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        values = np.array([int(p.piece[1:-1], 16) if b else 0 for p, b in zip(spec.pieces, self._is_byte, strict=True)])
        self._continues = (values & 0xC0) == 0x80
        self._chars = np.array([len(p.piece) for p in spec.pieces])
        # A piece that may stand before others when they are decoded apart from the text's start.
        normal = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL
        self._lead = next(i for i, p in enumerate(spec.pieces) if p.type == normal and BLANK not in p.piece)
        self._lead_chars = len(spec.pieces[self._lead].piece)

    def encode(self, texts: list[str], add_end: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids, and the byte offsets between which they lie: one more than ids."""
        rewritten = [self._rewriter(t) for t in texts]
        chunks = [self._chunks(new) for new, _ in rewritten]
        encoded = iter(self._encode_chunks([c for several in chunks for c in several]))
        out = []
        for several, (_, source) in zip(chunks, rewritten, strict=True):
            ids, chars = (np.concatenate(x) for x in zip(*(next(encoded) for _ in several), strict=True))
            bounds = source[np.append(0, np.cumsum(chars))]
            if add_end:
                ids, bounds = np.append(ids, self._library.eos_id()), np.append(bounds, bounds[-1])
            out.append((ids, bounds))
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        return [ids for ids, _ in self.encode(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids, as the library's ``decode`` gives it."""
        texts = [""] * len(ids)
        short = [i for i, x in enumerate(ids) if len(x) <= self._chunk]
        for i, text in zip(short, self._library.decode([ids[i].tolist() for i in short], num_threads=1) if short else [], strict=True):
            texts[i] = text
        for i in set(range(len(ids))) - set(short):
            texts[i] = self._decode_long(ids[i])
        return texts

    def _decode_long(self, ids: np.ndarray) -> str:
        # No cut lies within a row of bytes that may form one character.
        cuts = [0]
        for at in range(self._chunk, len(ids), self._chunk):
            free = np.flatnonzero(~self._is_byte[ids[at:]][: self._chunk])
            if len(free):
                cuts.append(at + int(free[0]))
        parts = [self._library.decode(ids[: cuts[1] if len(cuts) > 1 else len(ids)].tolist())]
        for a, b in pairwise([*cuts[1:], len(ids)]):
            parts.append(self._library.decode([self._lead, *ids[a:b].tolist()])[self._lead_chars :])
        return "".join(parts)

    def _chunks(self, text: str) -> list[str]:
        """The text cut where two neighbouring characters are in no piece together."""
        cuts = [0]
        while self._in_bytes and len(text) - cuts[-1] > self._chunk:
            near = range(cuts[-1] + self._chunk, len(text))
            cuts.append(next((p for p in near if text[p - 1 : p + 1] not in self._joined), len(text)))
        return [text[a:b] for a, b in pairwise([*cuts, len(text)])]

    def _encode_chunks(self, chunks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each chunk, and how many characters each of them stands for."""
        for at in range(0, len(chunks), 32):
            some = chunks[at : at + 32]
            if self._in_bytes:
                for ids in self._plain.encode(some, num_threads=1):
                    ids = np.array(ids, np.int32)
                    yield ids, np.where(self._is_byte[ids], ~np.append(self._continues[ids[1:]], False)[: len(ids)], self._chars[ids])
            else:
                # An unknown piece is as long as the text it stands for.
                for pieces in self._plain.encode(some, out_type=str, num_threads=1):
                    yield np.array(self._plain.piece_to_id(pieces), np.int32), np.array([len(p) for p in pieces], np.int64)


class Rewriter:
    """Rewrites a text as a model does before it looks for pieces."""

    def __init__(self, spec):
        rules = spec.normalizer_spec
        self._map = character_map(rules.precompiled_charsmap)
        symbols = [p.piece for p in spec.pieces if p.type == p.USER_DEFINED]
        self._map.update((s, s) for s in symbols)
        self._longest = max(map(len, self._map), default=0)
        # A prefix that the map knows begins with one of these characters or pairs.
        single = "".join(re.escape(k) for k in self._map if len(k) == 1)
        second = "".join(re.escape(c) for c in sorted({k[1] for k in self._map if len(k) > 1}))
        self._changes = re.compile("|".join([f"[{single}]"] * bool(single) + [f".(?=[{second}])"] * bool(second)) or "(?!)", re.DOTALL)
        self._joins_blanks, self._marks = rules.remove_extra_whitespaces, rules.escape_whitespaces
        self._adds_blank, self._at_end = rules.add_dummy_prefix, spec.trainer_spec.treat_whitespace_as_suffix

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The new text, and for each of its characters and its end the byte offset in the old one."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (codes >= 0x80).astype(np.int32) + (codes >= 0x800) + (codes >= 0x10000)
        source = np.append(0, np.cumsum(widths, dtype=np.int32))
        if self._map and self._changes.search(text):
            text, origin = self._replaced(text)
            source = source[origin]
        if self._joins_blanks and text:
            blank = np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
            kept = ~(blank & np.append(True, blank[:-1]))
            end = len(text.rstrip(" "))
            kept[end:] = False
            source = np.append(source[:-1][kept], source[end])
            text = re.sub(" +", " ", text.strip(" "))
        if text and self._adds_blank:
            text = text + " " if self._at_end else " " + text
            source = np.append(source, source[-1]) if self._at_end else np.append(source[0], source)
        return text.replace(" ", BLANK) if self._marks else text, source

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text with the longest known prefix replaced at each position, and the characters it came from."""
        parts, origin, at = [], [], 0
        for found in self._changes.finditer(text):
            i = found.start()
            if i < at:
                continue
            known = next((n for n in range(min(self._longest, len(text) - i), 0, -1) if text[i : i + n] in self._map), 0)
            if known:
                new = self._map[text[i : i + known]]
                parts += [text[at:i], new]
                origin += [np.arange(at, i), np.full(len(new), i)]
                at = i + known
        parts.append(text[at:])
        origin.append(np.arange(at, len(text) + 1))
        return "".join(parts), np.concatenate(origin)


def character_map(compiled: bytes) -> dict[str, str]:
    """What a model's compiled character map replaces, and by what.

    The map is a trie of UTF-8 bytes, stored as a double array, and the new texts, each
    ended by a zero byte. All nodes of one depth are opened together.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]

    def children(at: np.ndarray) -> np.ndarray:
        return at ^ (units[at] >> 10 << ((units[at] & 0x200) >> 6))

    out, base, keys = {}, children(np.zeros(1, np.int64)), [b""]
    byte = np.arange(1, 256)
    while len(base):
        nodes = base[:, None] ^ byte
        parent, label = np.nonzero((nodes < len(units)) & (units[np.minimum(nodes, len(units) - 1)] & 0x800000FF == byte))
        nodes = nodes[parent, label]
        keys = [keys[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), label.tolist(), strict=True)]
        base = children(nodes)
        for i in np.flatnonzero(units[nodes] & 0x100).tolist():
            start = int(units[base[i]] & 0x7FFFFFFF)
            out[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return out
