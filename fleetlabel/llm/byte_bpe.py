"""Vocabulary of a byte-level BPE tokenizer file, and the splitting of texts into pre-tokens.

The file is the JSON format of the ``tokenizers`` library with a ``ByteLevel`` pre-tokenizer.
Merges never cross a pre-token, so counting and encoding work on distinct pre-tokens.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import regex

#: The split pattern of the ByteLevel pre-tokenizer.  Words are by far the most frequent and tried first; no other
#: alternative can start where one does.
PRE_TOKEN = regex.compile(
    r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")


def byte_letters() -> dict[str, int]:
    """Letter -> byte: printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    tokens: list[bytes]                       #: token id -> bytes
    special: dict[str, int]                   #: special string -> id
    merges: dict[tuple[int, int], tuple[int, int]]  #: (left, right) -> (rank, merged id)
    byte_ids: np.ndarray                      #: byte -> id

    def split(self, text: str) -> tuple[list[str], list[tuple[int, int]]]:
        """Pre-tokens of a text, and (position among them, id) of each special string in it."""
        found: list[tuple[int, int]] = []
        if not any(s in text for s in self.special):
            return PRE_TOKEN.findall(text), found
        pieces: list[str] = []
        for part in regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text):
            if part in self.special:
                found.append((len(pieces), self.special[part]))
            else:
                pieces += PRE_TOKEN.findall(part)
        return pieces, found


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path}: only byte-level BPE without prefix space or normaliser is supported")
    letters, ids = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for text, i in ids.items():
        tokens[i] = bytes(map(letters.__getitem__, text))
    for text, i in special.items():
        tokens[i] = text.encode()
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    byte_ids = np.empty(256, np.int64)
    for letter, b in letters.items():
        byte_ids[b] = ids[letter]
    return Vocabulary(tokens, special, merges, byte_ids)
