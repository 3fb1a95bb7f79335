"""Ids of whole texts from a word-level BPE vocabulary, by way of a table of distinct words.

The vocabulary file names a normalisation and a pattern that cuts a text into
words; merges never reach across them. So a Python worker runs the merges
once per distinct word and looks the others up. The table is emptied when it
is full, so its memory does not grow with the corpus.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

TABLE_ROWS = 700_000
#: Latin text, in which every Unicode version sees the same letters, digits and spaces, and which is composed already.
PLAIN = re.compile("[\t-\r -~\xa1-\u024f]*").fullmatch

# Byte-level vocabularies write a byte as the character of its number, or as
# one from 256 on, counted up, where that character would not be visible.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(HIDDEN)}


class WordCodec:
    """Encodes whole texts exactly as the tokenizer does without special tokens."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.parts_of = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = [token["content"] for token in spec["added_tokens"]]
        #: Ids of what stands between spaces, and of the parts the pattern cuts it into.
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _merged(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _plain(self, text: str) -> bool:
        return PLAIN(text) is not None and not any(token in text for token in self.added)

    def _word(self, word: str) -> bytes:
        if not self._plain(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        found = []
        for part in self.parts_of(word.lower()):
            if part not in self.parts:
                self.parts[part] = self._merged(part)
            found.append(self.parts[part])
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers in the machine's byte order."""
        # Python's split() knows more kinds of space than the vocabulary, but not in plain text.
        words = text.split() if PLAIN(text) else text.split(" ")
        table = self.words
        new = set(words).difference(table)
        if len(table) + len(new) > TABLE_ROWS:
            table.clear()
            self.parts.clear()
            new = set(words)
        for word in new:
            table[word] = self._word(word)
        return b"".join([table[word] for word in words])


@lru_cache(1)
def codec_of(vocabulary: str) -> WordCodec:
    """One codec, and so one table, for all tasks that a Python worker runs."""
    return WordCodec(vocabulary)
