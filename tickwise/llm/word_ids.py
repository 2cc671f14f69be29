"""Token ids looked up word by word, for vocabularies that drop white space."""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable
from typing import Any

from tickwise.llm.byte_bpe import byte_characters

CACHED_WORDS = 400_000
LATIN_END = "\u0180"
BYTE_CHARACTERS = dict(enumerate(byte_characters()))

# How a tokenizer file must prepare texts for the lookup by word to be right:
# lower case, white space dropped, and this pattern's matches encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def latin(category: str) -> str:
    """The characters before ``LATIN_END`` of a Unicode category, for a character class."""
    return "".join(re.escape(c) for c in map(chr, range(ord(LATIN_END))) if unicodedata.category(c)[0] == category)


LATIN_PARTS = re.compile(
    SPLIT_PATTERN.replace(r"\p{L}", latin("L")).replace(r"\p{N}", latin("N")).replace(r"\s", "\t-\r \x85\xa0")
)
# Letters from here on may be composed, or change their length in lower case.
FOREIGN = re.compile(f"[{LATIN_END}-\U0010ffffİ]")


def word_tokenizer(file: bytes):
    """The tokenizer of a ``.json`` file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Filled(dict):
    """A store that makes what it lacks."""

    def __init__(self, make: Callable[[Any], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: Any) -> bytes:
        value = self[key] = self.make(key)
        return value


class WordIds:
    """Ids of whole texts, the same as the tokenizers library gives without added special tokens.

    If the file splits texts as ``NORMALIZER`` and ``PRE_TOKENIZER`` say, no
    token reaches across a word, and each word is encoded when it is first met.
    A store that is full starts anew.  Any other file, and texts that hold one
    of its special strings, go to the library whole.
    """

    def __init__(self, file: bytes):
        self.tokenizer = word_tokenizer(file)
        settings = json.loads(file)
        self.by_word = (settings["normalizer"], settings["pre_tokenizer"]) == (NORMALIZER, PRE_TOKENIZER)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.parts, self.words = Filled(self.part), Filled(self.whole)

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids."""
        string = text.decode()
        if not self.by_word or any(special in string for special in self.special):
            return self.whole(string)
        for store in (self.parts, self.words):
            if len(store) > CACHED_WORDS:
                store.clear()
        if string.isascii() or not FOREIGN.search(string):
            return self.latin(string)
        # Nothing is composed across ASCII white space, so words can be told apart.
        words = (word.decode() for word in text.split())
        return b"".join(self.words[word] if FOREIGN.search(word) else self.latin(word) for word in words)

    def latin(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(text.lower())))

    def part(self, part: str) -> bytes:
        """A match of the split pattern goes to the merges as it is, one character a byte."""
        tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return pack_ids([t.id for t in tokens])

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
