"""Byte-level BPE token ids, for vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PART_CHARS = 1 << 20  # longer texts are encoded in parts, which bounds memory
# No token spans the place between another character and a blank, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) ")
# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids as the tokenizers library gives them, from a faster encoder wherever that one can serve.

    Special strings inside a text become their special tokens, as is that library's default.
    """

    def __init__(self, content: bytes):
        spec, letters = json.loads(content), byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        made = [vocabulary[m.replace(" ", "")] for m in merges]
        if (made != sorted(made) or spec["normalizer"] or spec["post_processor"] or spec["truncation"]
                or spec["pre_tokenizer"].get("add_prefix_space") or spec["pre_tokenizer"]["type"] != "ByteLevel"):
            raise ValueError("this kind of tokenizer is not supported")
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._content, self._library = content, None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without any that the text does not call for."""
        parts, begin = [], 0
        while len(text) - begin > PART_CHARS and (cut := _CUT.search(text, begin + PART_CHARS)):
            parts.append(self._encode(text[begin:cut.start()]))
            begin = cut.start()
        last = self._encode(text[begin:])
        return np.concatenate([*parts, last]) if parts else last

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the fast encoder gives up on very long runs of blanks
            self._library = self._library or Tokenizer.from_str(self._content.decode())
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
