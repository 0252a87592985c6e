"""Language identification: known words first, shorter and shorter character n-grams after them.

The model holds, for each language, the log frequency of words and of character n-grams.  A
word of the text that the model knows counts with its own frequencies.  An unknown word is cut
from the left into the longest n-grams the model knows: four characters, then three, two, one.
The language with the highest sum wins.
"""

from __future__ import annotations

import pickle
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlabel.llm.worker_slot import hold

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray                       #: log share of each language's words
    words: dict[str, np.ndarray]            #: word -> log frequency per language
    grams: dict[str, np.ndarray]            #: n-gram -> log frequency per language, among grams of its length
    remembered: int = 100_000               #: distinct words whose scores a worker keeps
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        total, at = np.zeros(len(self.languages)), 0
        while at < len(word):
            size = next((n for n in range(LONGEST_GRAM, 0, -1) if word[at:at + n] in self.grams), 0)
            if size:
                total = total + self.grams[word[at:at + size]]
            at += min(size, len(word) - at) or 1
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is that language's share, from 0 to 1."""
        words = _WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if self._scores is None or len(self._rows) > self.remembered:
            self._rows, self._scores = {}, np.zeros((1024, len(self.languages)))
        rows = self._rows
        fresh = set(words).difference(rows)
        if len(rows) + len(fresh) > len(self._scores):
            self._scores = np.resize(self._scores, (2 * (len(rows) + len(fresh)), len(self.languages)))
        for word in fresh:
            self._scores[len(rows)] = self.word_score(word)
            rows[word] = len(rows)
        total = self.prior + self._scores[list(map(rows.__getitem__, words))].sum(axis=0)
        share = np.exp((total - total.max()) / np.sqrt(len(words)))
        best = int(np.argmax(total))
        return self.languages[best], float(share[best] / share.sum())


def _log_frequencies(rows: list, languages: list[str], groups: dict[str, int]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each text per language, within its group."""
    place = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        counts.setdefault(r["piece"], np.full(len(languages), 0.5))[place[r["lang"]]] += r["n"]
    totals: dict[int, np.ndarray] = {}
    for piece, n in counts.items():
        totals[groups[piece]] = totals.get(groups[piece], 0) + n
    return {piece: np.log(n / totals[groups[piece]]) for piece, n in counts.items()}


def fit_language_model(labelled: DataFrame, sample_rows: int = 5_000, least_count: int = 3,
                       text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows, chosen by a hash of ``key``.

    ``sample_rows`` bounds the model, which is collected and sent to every task: pieces seen
    fewer than ``least_count`` times in the sample are left out.  Rows with a NULL text or
    language teach nothing; with no usable row, every text is ``und``.
    """
    labelled = (labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang"))
                .filter("lang IS NOT NULL AND text IS NOT NULL"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("piece"))
             .groupBy("lang", "piece").agg(F.count("*").alias("n")).persist())
    grams = (words.select("lang", "n", F.explode(F.expr(f"""
                flatten(transform(sequence(1, {LONGEST_GRAM}), k -> if(char_length(piece) < k, array(),
                    transform(sequence(1, char_length(piece) - k + 1), i -> substring(piece, i, k)))))""")).alias("piece"))
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    frequent = lambda counts: (counts.groupBy("piece").agg(F.collect_list(F.struct("lang", "n")).alias("by"), F.sum("n").alias("all"))
                               .filter(F.col("all") >= least_count).select("piece", F.inline("by")).collect())
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    word_rows, gram_rows = frequent(words), frequent(grams)
    words.unpersist()
    languages = sorted(totals)
    n = np.array([totals[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(n / n.sum()) if len(n) else n,
                         _log_frequencies(word_rows, languages, {r["piece"]: 0 for r in word_rows}),
                         _log_frequencies(gram_rows, languages, {r["piece"]: len(r["piece"]) for r in gram_rows}))


def identify_language(model: LanguageModel, text: str = "text") -> Column:
    """Struct (``lang_pred``, ``score``) for each whole text.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 for a NULL text or one
    without a letter.  Ties go to the first language in text order.
    """
    packed, name = pickle.dumps(model), uuid.uuid4().hex

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        own = hold(("language", name), lambda: pickle.loads(packed))
        found = [own.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    return identify(F.col(text))
