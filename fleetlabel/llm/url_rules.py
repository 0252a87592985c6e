"""URL filter: rules found through their rarest literal token, then confirmed by a regex.

Two kinds of rule share one index:

* ``HostPathRule``: a host (with all its subdomains) and a path prefix, such as
  ``example.org/es/``.  The longest fitting rule decides and is reported.
* ``PatternRule``: a regular expression over the whole URL and a literal token every matching
  URL contains.  It decides only where no host-and-path rule fits.

Every rule lists the literal tokens (runs of ASCII letters and digits) that a fitting URL must
contain as whole tokens.  One aggregate over all URLs counts those tokens; each rule is then
filed under its rarest one.  A URL looks up the rules of its own tokens and runs only their
regular expressions, so the cost of a URL does not grow with the number of rules.  The lookup
is a constant array inside the plan, and rows never leave their partition after the count.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostPathRule:
    """``text`` is a host followed by a path prefix, such as ``com/fr/``."""

    text: str
    verdict: str

    def literals(self) -> list[str]:
        host, slash, path = self.text.partition("/")
        # The last path token is a whole URL token only when a delimiter follows it in the rule.
        whole = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", slash + path) if not re.search("[A-Z]", path) else []
        return re.findall(r"[a-z0-9]+", host.lower()) + whole

    def regex(self) -> str:
        """Applied to ``host`` + ``#`` + ``path``; neither of the two can hold a ``#``."""
        host, slash, path = self.text.partition("/")
        return rf"\A(?:[^#]*\.)?{_quoted(host.lower())}#{_quoted(slash + path)}"


@dataclass(frozen=True)
class PatternRule:
    """``regex`` is searched in the lower-cased URL; ``token`` is a whole token of every match."""

    regex: str
    token: str
    verdict: str = BLOCK


#: Hosts that exist to sell, gamble or farm links.
SPAM_PATTERNS = [
    PatternRule(r"://[^/?#]*\bcheap-pills\b", "pills"),
    PatternRule(r"://[^/?#]*\bspam-farm\b", "spam"),
    PatternRule(r"://[^/?#]*\b(?:online-)?casino\b", "casino"),
    PatternRule(r"://[^/?#]*\bfree-?download\b[^/?#]*", "download"),
    PatternRule(r"://[^/?#]*\bxxx\b", "xxx"),
]


def _quoted(text: str) -> str:
    """A literal as a Java regular expression."""
    return re.sub(r"([^A-Za-z0-9\n])", r"\\\1", text)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both are empty without ``://`` or for NULL."""
    rest = F.expr(f"CASE WHEN instr(`{url}`, '://') > 0 THEN substring(`{url}`, instr(`{url}`, '://') + 3) ELSE '' END")
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)))


def _url_tokens(url: str) -> F.Column:
    # The token of a free pattern may touch any delimiter, so the whole URL is tokenised.
    return F.array_distinct(F.split(F.translate(F.coalesce(F.col(url), F.lit("")), _UPPER, _LOWER), "[^a-z0-9]+"))


def _literal_counts(pages: DataFrame, url: str, literals: set[str]) -> dict[str, int]:
    """URLs holding each literal of a rule; at most one row per literal reaches the driver."""
    rows = (pages.select(F.explode(F.array_intersect(_url_tokens(url), F.array(*map(F.lit, sorted(literals))))).alias("token"))
            .groupBy("token").count().collect())
    return {r["token"]: r["count"] for r in rows}


def judge_urls(pages: DataFrame, rules: list[HostPathRule], patterns: list[PatternRule] = SPAM_PATTERNS,
               url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting host-and-path rule decides (ties: the longer host, then the first in
    text order).  Without one, a matching pattern decides (ties: the first listed), and after
    that ``default``; ``rule`` is NULL in both cases.  NULL, empty and scheme-less URLs have an
    empty host and path, so only patterns and the default apply.  Repeated rows are judged
    each on their own; existing columns named like the four new ones are replaced.
    """
    for r in rules:
        if not r.text.partition("/")[0]:
            raise ValueError(f"rule without a host: {r.text!r}")
    ranked = sorted(rules, key=lambda r: (-len(r.text), -len(r.text.partition("/")[0]), r.text))
    entries = [(r.literals(), {"re": r.regex(), "rule": r.text, "verdict": r.verdict, "on": 0}) for r in ranked]
    entries += [([p.token], {"re": p.regex, "rule": None, "verdict": p.verdict, "on": 1}) for p in patterns]
    pages = with_host_and_path(pages.drop("host", "path", "rule", "verdict"), url)
    if not entries:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    counts = _literal_counts(pages, url, {t for tokens, _ in entries for t in tokens})
    slots = 1 << max(4, (2 * len(entries)).bit_length())
    index: list[list[dict]] = [[] for _ in range(slots)]
    for rank, (tokens, entry) in enumerate(entries):
        rarest = min(tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        index[zlib.crc32(rarest.encode()) % slots].append({"rank": rank, "token": rarest} | entry)

    kind = "array<array<struct<rank:int,token:string,on:int,re:string,rule:string,verdict:string>>>"
    return (pages
            .withColumn("_tokens", _url_tokens(url))
            .withColumn("_subject", F.concat("host", F.lit("#"), "path"))
            .withColumn("_whole", F.translate(F.coalesce(F.col(url), F.lit("")), _UPPER, _LOWER))
            .withColumn("_index", F.from_json(F.lit(json.dumps(index)), kind))
            .withColumn("_hit", F.expr(f"""
                array_min(flatten(transform(_tokens, t -> filter(_index[cast(crc32(t) % {slots} as int)],
                    r -> r.token = t AND CASE r.on WHEN 0 THEN _subject RLIKE r.re ELSE _whole RLIKE r.re END))))"""))
            .withColumn("rule", F.col("_hit.rule"))
            .withColumn("verdict", F.coalesce("_hit.verdict", F.lit(default)))
            .drop("_tokens", "_subject", "_whole", "_index", "_hit"))
