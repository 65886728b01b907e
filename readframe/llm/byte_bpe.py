"""Token ids of whole texts from a byte-level BPE tokenizer file.

The ids are those the ``tokenizers`` library gives without added special tokens.
Where a vocabulary's ids rise with merge priority, ``tiktoken`` gives the same
ids several times faster, and faster still by a split pattern without look-ahead
for text that has no two white-space characters in a row. A tokenizer file of
any other kind goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re

import numpy as np

# The split pattern of byte-level BPE, with its last part apart.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
SPACES, SINGLE_SPACES = r"\s+(?!\S)|\s+", r"\s"
LONG_BLANK = 10_000


class TextEncoder:
    """Encodes texts with the tokenizer whose JSON file content is given.

    Strings of special tokens in a text are these tokens, or without ``special`` plain text.
    """

    def __init__(self, tokenizer_json: str, special: bool = True):
        self._json, self._special, self._other = tokenizer_json, special, None
        vocabulary = ranked_vocabulary(json.loads(tokenizer_json))
        self._fast = vocabulary is not None
        if vocabulary:
            import tiktoken

            ranks, added = vocabulary
            self._any, self._single = (
                tiktoken.Encoding("byte_bpe", pat_str=WORDS + end, mergeable_ranks=ranks, special_tokens=added)
                for end in (SPACES, SINGLE_SPACES)
            )

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as unsigned 32-bit integers."""
        # The split pattern steps back over a row of white space, so a very long one is left to the other library.
        if not self._fast or (len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text)):
            return np.array(self._library().encode(text, add_special_tokens=False).ids, "<u4")
        encoding = self._any if re.search(r"\s\s", text) else self._single
        allowed = "all" if self._special else set()
        return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4", copy=False)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        tokens = self._library().get_vocab(with_added_tokens=True)
        added = {t.content for t in self._library().get_added_tokens_decoder().values()}
        byte_of = _letters_of_bytes()
        out = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            out[i] = token.encode() if token in added else bytes(byte_of[c] for c in token)
        return out

    def _library(self):
        if self._other is None:
            from tokenizers import Tokenizer

            self._other = Tokenizer.from_str(self._json)
            self._other.no_truncation()
            self._other.no_padding()
            self._other.encode_special_tokens = not self._special
        return self._other


def ranked_vocabulary(spec: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Tokens by their bytes and special tokens, or None where ids don't rise with merge priority."""
    pre, model, added = spec.get("pre_tokenizer") or {}, spec.get("model", {}), spec.get("added_tokens", [])
    plain = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not model.get("ignore_merges")
        and not any(model.get(k) for k in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix"))
        and spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space", True)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
    )
    if not plain:
        return None
    vocab, special = model["vocab"], {t["content"]: t["id"] for t in added}
    made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if len(vocab.keys() - special.keys()) != 256 + len(made) or made != list(range(256, 256 + len(made))):
        return None
    byte_of = _letters_of_bytes()
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}, special


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others as letters from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
