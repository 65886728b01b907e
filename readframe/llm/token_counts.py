"""Token counts of whole texts under a sentencepiece model, huge texts included.

The tokenizer's memory and time grow with the text it gets at once. A long text
is therefore encoded in chunks that overlap. Two neighbouring chunks are spliced
at a position in their overlap where both have a token boundary and where no
vocabulary piece holds the two characters around it. No merge can ever cross such
a position, so the spliced tokens are those of the whole text. An overlap without
such a position is widened until there is one or the text ends.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8


def count_tokens(
    docs: DataFrame,
    model_path: str,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Tokens are those of the model without begin, end or other added tokens. A
    null text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids give
    a row each. Other columns are ignored. The model file is read where the job
    is started and sent to the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counter = TokenCounter(model, chunk_chars, overlap_chars)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = counter.counts(texts)
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = StructType(
        [StructField(id_col, rows.schema[0].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    )
    return rows.mapInArrow(counted, schema)


class TokenCounter:
    def __init__(self, model: bytes, chunk_chars: int, overlap_chars: int):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self._encoder = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        # Chunks are only safe where characters stay as they are wherever the text is cut.
        self._splits = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
        self._joined = {a + b for p in spec.pieces for a, b in zip(p.piece, p.piece[1:], strict=False)}
        self._chunk, self._overlap = chunk_chars, overlap_chars

    def counts(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        short = []
        for i, text in enumerate(texts):
            if self._splits and len(text) > self._chunk:
                out[i] = self._count_long(text)
            else:
                short.append(i)
        for at in range(0, len(short), 32):
            some = short[at : at + 32]
            for i, ids in zip(some, self._encoder.encode([texts[i] for i in some], num_threads=1), strict=True):
                out[i] = len(ids)
        return out

    def _starts(self, text: str) -> list[int]:
        """Where each token begins, in characters of the text."""
        spans = [p.begin for p in self._encoder.encode(text, return_type="proto").pieces]
        if text.isascii():
            return spans
        at, chars, raw = 0, 0, text.encode()
        for k, begin in enumerate(spans):
            chars += len(raw[at:begin].decode())
            at, spans[k] = begin, chars
        return spans

    def _count_long(self, text: str) -> int:
        total, begin, spliced = 0, 0, 0  # tokens before `spliced` are counted
        size, overlap = self._chunk, self._overlap
        starts = self._starts(text[:size])
        while begin + size < len(text):
            end = begin + size
            after = max(begin, end - overlap)
            following = self._starts(text[after : after + self._chunk + overlap])
            cut = self._stable(text, {begin + s for s in starts} & {after + s for s in following}, max(after, spliced), end)
            if cut is None:
                # No proven boundary: this chunk takes in more text, and so does the overlap.
                size, overlap = size + overlap, 2 * overlap
                starts = self._starts(text[begin : begin + size])
                continue
            total += sum(spliced <= begin + s < cut for s in starts)
            begin, spliced, starts = after, cut, following
            size, overlap = self._chunk + overlap, self._overlap
        return total + sum(begin + s >= spliced for s in starts)

    def _stable(self, text: str, boundaries: set[int], low: int, high: int) -> int | None:
        """The last boundary strictly between low and high that no vocabulary piece can cross."""
        for p in sorted(boundaries, reverse=True):
            if low < p < high and text[p - 1 : p + 1].replace(" ", "▁") not in self._joined:
                return p
        return None
