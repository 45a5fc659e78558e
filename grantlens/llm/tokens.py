"""Byte-level BPE token ids, equal to those of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from functools import cached_property
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space of this length overflows the stack of tiktoken's pattern matcher.
LONG_BLANK = 100_000
_BLANKS = re.compile(rf"(?:^|\S)\s{{{LONG_BLANK}}}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes are themselves, the others are numbered from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerFile(NamedTuple):
    """A byte-level BPE: the file's text, its tokens' ids, and those of special tokens."""

    text: str
    ids: dict[bytes, int]
    special: dict[str, int]


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    model, letters = json.loads(text), _byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    return TokenizerFile(text, {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}, special)


class ByteEncoder:
    """Encodes texts by a byte-level BPE. With ``special``, a special token spelled out in a
    text is one id; otherwise its letters are ordinary text."""

    def __init__(self, file: TokenizerFile, special: bool = True):
        self.file, self.special = file, special
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=file.ids, special_tokens=file.special)

    @cached_property
    def exact(self) -> Tokenizer:
        """The slower encoder, built by the first text that needs it."""
        tokenizer = Tokenizer.from_str(self.file.text)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and _BLANKS.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all" if self.special else set(), disallowed_special=())
