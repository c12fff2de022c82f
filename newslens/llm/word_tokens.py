"""Fast token ids for a word-based BPE vocabulary.

The ``tokenizers`` library spends most of its time on each call and on
normalising text it has seen before. Here a whole text is normalised and split
at once, and each distinct word is encoded once.
"""

from __future__ import annotations

import re
from array import array
from unicodedata import is_normalized

import regex
from tokenizers import Tokenizer

#: Words remembered before the memory starts afresh.
REMEMBERED = 300_000

#: How the vocabulary's pre-tokenizer splits normalised text.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: The same, faster, for texts whose only numbers are decimal digits.
PLAIN_PARTS = re.compile(r"[^\W\d_]+|\d|'(?:s|t|re|ve|m|ll|d)|(?:[^\s\w]|_)+")
OTHER_NUMBERS = regex.compile(r"[\p{Nl}\p{No}]")
#: The vocabulary spells bytes as characters: printable ones of Latin-1 as they
#: are, the others by the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Control characters that Python takes for white space, but Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class _Memory(dict):
    """Encodes what is not yet there."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[key] = self.encode(key)
        return ids


class WordTokenizer:
    """Ids of a tokenizer file whose pre-tokenizer splits lower-cased text into
    words, digits and punctuation; the strings of special tokens are ordinary
    text."""

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        self._normal = self._whole.normalizer.normalize_str
        self._model = self._whole.model.tokenize
        self._parts = _Memory(self._encode_part)

    def _library(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable()
        spelled = part if plain else part.encode().decode("latin-1").translate(SPELLING)
        return array("I", [t.id for t in self._model(spelled)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as unsigned 32-bit integers in native byte order."""
        if SEPARATORS.search(text):
            return self._library(text)
        # Composed text is only lower-cased; a capital sigma's form depends on
        # its place for Python, but not for the library.
        plain = is_normalized("NFC", text) and "\u03a3" not in text
        normal = text.lower() if plain else self._normal(text)
        parts = PLAIN_PARTS if normal.isascii() or not OTHER_NUMBERS.search(normal) else PARTS
        return b"".join(map(self._parts.__getitem__, parts.findall(normal)))

    def forget(self) -> None:
        """Free the remembered words."""
        self._parts.clear()
