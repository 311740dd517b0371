"""Token ids of whole texts, long ones encoded part by part.

A byte-level BPE tokenizer treats a text as a row of independent pieces: no token ever spans
a place where a single white-space character stands between two other characters (the white
space belongs to what follows). Cutting there changes no id.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

# White space as tokenizers see it; Python's own class has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}][^{SPACE}])")
# How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 1 << 19
# The faster library runs out of stack on much longer runs of white space than this.
LONG_SPACE = re.compile(f"[{SPACE}]{{1000}}")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """The text cut at safe places into parts of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Encoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules.get("pre_tokenizer") or {}
        self.cuts = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and rules.get("normalizer") is None
        )
        added = [t["content"] for t in rules.get("added_tokens") or []]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.plain = _plain_encoding(rules["model"]["vocab"], rules["model"]["merges"], added) if self.cuts else None

    def encode(self, text: str) -> bytes:
        return b"".join(array("I", self._ids(part)).tobytes() for part in (segments(text) if self.cuts else [text]))

    def _ids(self, text: str) -> list[int]:
        if self.plain and not (self.added and self.added.search(text)) and not LONG_SPACE.search(text):
            return self.plain.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _plain_encoding(vocabulary: dict[str, int], merges: list, added: list[str]):
    """The same merges for a library that encodes several times faster; None if it can't follow them.

    It always merges the pair with the lowest id, so ids must follow the order of the merges.
    """
    import tiktoken

    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
    ids = [vocabulary[a + b] for a, b in pairs]
    if ids != sorted(set(ids)):
        return None
    # Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
