"""Surrogates for personal data: keyed replacements that look like the original.

Every kind of entity is replaced by a keyed permutation of all values of its own form, so the
surrogate keeps type, format, letter case and script, and a first name keeps its gender.  A
permutation never sends two values to one: different entities stay different and the same
entity gets the same surrogate in every document, without any shared table.  What is compared is
an entity's content: a phone number written with other punctuation stays the same number.

``count_collisions`` checks distinctness and coreference over a whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import ipaddress
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlabel.llm.first_names import FIRST_NAMES

#: Forms of address, which give away a name after them.
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
_PART = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+"
_NAME = rf"{_PART}(?:-{_PART})?"
#: Small words inside a family name; they stay as they are.
PARTICLES = "van von vom zu der den ter de del della di da do dos das du la le el al bin ibn".split()
_FAMILY = rf"(?:(?:{'|'.join(PARTICLES)})\ ){{0,3}}{_NAME}"
#: The group of each listed first name.
_GROUP = {name: group for group, names in FIRST_NAMES.items() for name in names}
#: Country calling codes: no code begins with another one.
_CALLING_CODE = regex.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{0,3}")

#: Tried in this order at each place.
PATTERN = regex.compile(rf"""
    (?P<email>(?<![\w.+%-])[\w+%-]+(?:\.[\w+%-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<secret>(?i:(?<=\b(?:token|secret|password|passwd|api_?key)["']?\s{{0,3}}[=:]\s{{0,3}}["']?))[A-Za-z0-9_+/-]{{8,}})
  | (?P<card>(?<![\w-])\d{{4}}(?P<gap>[ -]?)\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{1,7}}(?![\w-]))
  | (?P<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:[ .-]?\d){{3,13}}(?!\w)
            |(?<![\w(])\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}(?!\w)
            |(?<![\w.-])\d{{3}}[.-]\d{{3}}[.-]\d{{4}}(?![\w-]))
  | (?P<name>(?<=\b(?:{TITLES})\.?\ )(?:\p{{Lu}}\.\ ){{0,2}}{_FAMILY}(?:\ {_FAMILY}){{0,2}}
           | \b(?=\p{{Lu}}\p{{Ll}}+[ -])\L<first>(?:-{_PART})?(?:\ (?:\p{{Lu}}\.|\L<first>)){{0,2}}\ {_FAMILY}\b)
""", regex.VERBOSE, first=list(_GROUP))
_TRIGGER = regex.compile(rf"@|\d\.\d|\d{{3}}|\+\d|[=:]|\b(?:{TITLES})\b")
_CAPITALISED = regex.compile(r"\p{Lu}\p{Ll}+(?=[ -])")


def worth_searching(text: str) -> bool:
    """Whether the text has a trigger or a listed first name; without one, no entity matches."""
    return bool(_TRIGGER.search(text)) or not _GROUP.keys().isdisjoint(_CAPITALISED.findall(text))


_VOWELS, _CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"
_ALPHABETS = ["0123456789", _VOWELS, _CONSONANTS, _VOWELS.upper(), _CONSONANTS.upper(), "àáâãäåèéêëìíîïòóôõöùúûü",
              "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ"]
_HEX = ["0123456789abcdef"]


@dataclass(frozen=True)
class Surrogates:
    """``key`` decides all replacements; whoever lacks it cannot undo them."""

    key: bytes

    def permute(self, value: int, size: int, purpose: str) -> int:
        """A keyed permutation of 0 .. ``size`` - 1: a Feistel network, repeated until it lands inside."""
        if size < 2:
            return value
        side = math.isqrt(size - 1) + 1
        width = (side.bit_length() + 7) // 8 + 8
        while True:
            left, right = divmod(value, side)
            for i in range(8):
                message = f"{purpose}|{size}|{i}|{right}".encode()
                digest = hmac.digest(self.key, message, "sha256")
                while len(digest) < width:
                    digest += hashlib.sha256(digest).digest()
                left, right = right, (left + int.from_bytes(digest[:width], "big")) % side
            value = left * side + right
            if value < size:
                return value

    def letters(self, text: str, purpose: str, alphabets: list[str] = _ALPHABETS) -> str:
        """Permute a text among all texts with the same kinds of characters in the same places."""
        kinds = [next((a for a in alphabets if c in a), None) for c in text]
        value, size = 0, 1
        for c, kind in zip(text, kinds):
            if kind:
                value, size = value * len(kind) + kind.index(c), size * len(kind)
        shape = "".join("?" if k is None else chr(65 + alphabets.index(k)) for k in kinds)
        value = self.permute(value, size, f"{purpose}|{shape}")
        out = list(text)
        for i in range(len(text) - 1, -1, -1):
            if kinds[i]:
                value, place = divmod(value, len(kinds[i]))
                out[i] = kinds[i][place]
        return "".join(out)

    def digits(self, text: str, purpose: str, keep: int = 0) -> str:
        """Permute the digits after the first ``keep``; everything else stays in place."""
        own = "".join(c for c in text if c in "0123456789")
        new = self.letters(own[keep:], f"{purpose}|{own[:keep]}")
        if purpose == "card":  # valid card numbers stay valid, others stay invalid
            while _luhn(own[:keep] + new) != _luhn(own):
                new = self.letters(new, f"{purpose}|{own[:keep]}")
        source = iter(own[:keep] + new)
        return "".join(next(source) if c in "0123456789" else c for c in text)

    def name(self, text: str) -> str:
        out = []
        for part in regex.split("([ -])", text):
            group = _GROUP.get(part)
            if group:
                names = FIRST_NAMES[group]
                out.append(names[self.permute(names.index(part), len(names), "|".join(group))])
            elif part in PARTICLES:
                out.append(part)
            else:
                new = self.letters(part, "name")
                while new in _GROUP:
                    new = self.letters(new, "name")
                out.append(new)
        return "".join(out)

    def replace(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.rpartition("@")
            site, _, top = domain.lower().rpartition(".")
            return f"{self.letters(local.lower(), 'mailbox')}@{self.letters(site, 'site')}.{top}"
        if kind == "ip":
            return str(ipaddress.IPv4Address(self.permute(int(ipaddress.IPv4Address(".".join(str(int(x)) for x in text.split(".")))), 2**32, "ip")))
        if kind == "phone":
            return self.digits(text, "phone", keep=len(_CALLING_CODE.match(content(kind, text))[0]) if text[0] == "+" else 0)
        if kind == "card":
            return self.digits(text, "card")
        if kind == "secret":
            return self.letters(text, "secret", _HEX if set(text) <= set(_HEX[0]) else _ALPHABETS)
        return self.name(text)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def content(kind: str, text: str) -> str:
    """What makes two mentions the same entity."""
    if kind in ("phone", "card"):
        return "".join(c for c in text if c in "0123456789")
    return text.lower() if kind == "email" else text


@functools.lru_cache(maxsize=100_000)
def _cached(key: bytes, kind: str, text: str) -> str:
    return Surrogates(key).replace(kind, text)


def replace_all(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and (kind, original, surrogate, start in the new text) of each."""
    if not worth_searching(text):
        return text, []
    out, found, at, size = [], [], 0, 0
    for m in PATTERN.finditer(text):
        new = _cached(key, m.lastgroup if m.lastgroup != "gap" else "card", m[0])
        kind = "card" if m.lastgroup == "gap" else m.lastgroup
        out += [text[at:m.start()], new]
        size += m.start() - at
        found.append({"kind": kind, "original": m[0], "surrogate": new, "start": size})
        size += len(new)
        at = m.end()
    return "".join([*out, text[at:]]), found


def with_surrogates(key: bytes, text: str = "text") -> Column:
    """Struct (``text``, ``entities``) for each whole text.

    NULL stays NULL with no entities; a text without personal data is unchanged.  ``entities``
    holds originals: drop it before publishing."""
    entity = pa.struct([("kind", pa.string()), ("original", pa.string()), ("surrogate", pa.string()), ("start", pa.int64())])

    @F.arrow_udf("struct<text:string,entities:array<struct<kind:string,original:string,surrogate:string,start:long>>>")
    def run(texts: pa.Array) -> pa.Array:
        found = [(None, []) if not t.is_valid else replace_all(t.as_py(), key) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(entity))],
                                          ["text", "entities"])

    return run(F.col(text))


def count_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several entities, and entities with several surrogates.

    ``replaced`` has a column ``entities`` as made by ``with_surrogates``.  Returns (``kind``,
    ``value``, ``others``); no row means that distinctness and coreference hold everywhere.
    """
    plain = lambda c: F.when(F.col("kind").isin("phone", "card"), F.regexp_replace(c, "[^0-9]", "")).when(F.col("kind") == "email", F.lower(c)).otherwise(F.col(c))
    pairs = (replaced.select(F.inline("entities")).select("kind", plain("original").alias("original"), plain("surrogate").alias("surrogate")).distinct())
    several = lambda by, other: (pairs.groupBy("kind", F.col(by).alias("value")).agg(F.count(other).alias("others")).filter("others > 1"))
    return several("surrogate", "original").unionByName(several("original", "surrogate"))
