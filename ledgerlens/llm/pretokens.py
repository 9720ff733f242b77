"""Byte-level BPE over a whole text, one pre-token at a time.

A byte-level tokenizer first cuts a text into pre-tokens (a word with the
space before it, a number, a run of signs, a run of white space) and encodes
each by itself. Few distinct pre-tokens make up most of a corpus, so each task
encodes every distinct one once and looks up the rest.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import numpy as np

LETTER, NUMBER, SIGN, SPACE, UNKNOWN = range(5)

# Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 300_000


def _kind(char: str, table: Any) -> int:
    category = table.category(char)
    if category == "Cn":
        return UNKNOWN
    if category[0] == "Z" or char in "\t\n\v\f\r\x85":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(category[0], SIGN)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each code point below 65,536. Those that changed between Unicode versions stay unknown,
    since a tokenizer may follow another version."""
    kinds = np.full(0x10000, UNKNOWN, dtype=np.uint8)
    for code in range(0x10000):
        old = _kind(chr(code), unicodedata.ucd_3_2_0)
        kinds[code] = old if old == _kind(chr(code), unicodedata) else UNKNOWN
    return kinds


# English contractions that the pattern of this tokenizer family splits off.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


# How this tokenizer family cuts texts, as its pattern.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if printable Latin-1, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


def certain(text: str) -> bool:
    """Whether every character has the same kind in all versions of Unicode."""
    if text.isascii():
        return True
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return codes.max() < 0x10000 and _kinds()[codes].max() < UNKNOWN


def character_kinds(text: str) -> np.ndarray:
    """The kind of every character; UNKNOWN, which is never white space, where it isn't certain."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes < 0x10000, _kinds()[np.minimum(codes, 0xFFFF)], UNKNOWN)


def pretoken_starts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Where each pre-token begins, and the kind of every character.

    None if a character's kind is not certain; the tokenizer itself must then cut the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    if codes.max() >= 0x10000:
        return None
    kinds = _kinds()[codes]
    if kinds.max() == UNKNOWN:
        return None
    begins = np.zeros(len(codes), dtype=bool)
    begins[0] = True
    change = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    begins[change] = True
    after_space = change[kinds[change - 1] == SPACE]
    begins[after_space - 1] = True  # the last white space before a word stands apart from the rest
    begins[after_space[codes[after_space - 1] == 32]] = False  # a plain space joins the word
    for at in np.flatnonzero(begins & (codes == 39)).tolist():
        found = next((c for c in CONTRACTIONS if text.startswith(c, at)), None)
        if found:
            begins[at + 1] = False
            if at + len(found) < len(codes):
                begins[at + len(found)] = True
    return np.flatnonzero(begins), kinds


def cut(text: str, starts: np.ndarray) -> list[str]:
    bounds = [*starts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


class Remembered(dict):
    """Results of a function per pre-token, computed when first asked for."""

    def __init__(self, compute: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a process."""
    return ByteLevelEncoder(tokenizer_json)


class ByteLevelEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    tiktoken encodes from the tokenizer file's own vocabulary; its ids are the same and come several
    times faster. Texts with special strings, characters of uncertain kind or white space that is too long
    for tiktoken's pattern go to the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letter = {c: b for b, c in enumerate(byte_letters())}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(letter[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        if certain(text) and not any(s in text for s in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:  # the pattern needs a stack as long as the white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
