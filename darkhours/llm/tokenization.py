"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Each entry uses about 150 bytes per Python worker. A smaller cache is slower but gives the same ids.
WORD_CACHE_SIZE = 1_300_000
_MAX_CACHED_LENGTH = 64
_PRINTABLE_LATIN = re.compile(r"[!-~\xa1-\xff]+")

# The normalizer and pre-tokenizer used by lowercase BPE vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _TokenCache(dict):
    """Caches the token ids of short strings, evicting all entries when full."""

    def __init__(self, encode: Callable, max_size: int):
        self._encode, self._limit = encode, max_size

    def __missing__(self, key) -> bytes:
        ids = self._encode(key)
        if len(self) >= self._limit:
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = ids
        return ids


class Encoder:
    """Encodes UTF-8 text in ``pack_token_ids`` format, without special tokens, truncation or padding.

    A tokenizer that drops whitespace encodes each word independently of context, so words are
    encoded once and cached. The library spends most of its time tracking offsets through
    normalization; printable Latin-1 doesn't need that and is passed directly to the BPE model.
    """

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self._by_word = all(
            config[name] == expected
            for name, expected in _WORD_TOKENIZER_CONFIG.items()
        ) and all(
            re.fullmatch(r"<\|\w+\|>", token["content"]) for token in added_tokens
        )
        self._split = regex.compile(_WORD_PATTERN).findall
        self._remembered = _TokenCache(self._word, cached_words).__getitem__

    def __call__(self, text: bytes) -> bytes:
        if self._by_word:
            return b"".join(map(self._remembered, text.split()))
        return self._in_full(text.decode(errors="replace"))

    def _in_full(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode(errors="replace")
        if not (word_bytes.isalpha() and word_bytes.islower()):
            if "<|" in word or not _PRINTABLE_LATIN.fullmatch(word):
                return self._in_full(word)
            if (parts := self._split(word.lower())) != [word]:
                return b"".join(map(self._remembered, map(str.encode, parts)))
            word = word_bytes.decode("latin-1").translate(_BYTE_SYMBOLS)
        return pack_token_ids([token.id for token in self._model.tokenize(word)])


@lru_cache(maxsize=1)
def worker_encoder(definition: str, cached_words: int) -> Encoder:
    """Return a shared ``Encoder`` so all tasks in a Python worker reuse its word cache."""
    return Encoder(definition, cached_words)
