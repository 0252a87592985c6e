"""Near duplicates against comparing every pair of documents."""

import random
import re

import numpy as np
import pytest

from fleetlabel.llm import shingles as S
from fleetlabel.llm.jaccard_join import near_duplicates
from fleetlabel.session import new_run_dir


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [(i, _set(t)) for i, t in rows]
    name = {i: i for i, _ in rows}

    def find(i):
        while name[i] != i:
            i = name[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                name[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def _rows():
    """Invented words: originals, copies with a few changes, shared passages, texts near the threshold."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(2, 7)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE ", "one two three four", "one two three four five", "one two three four five six",
             "a\x85b c\xa0d", "É é", "é é", "a b c d e " * 30]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 14, 40, 120, 400]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40 + 1)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = copy[:-(1 + len(copy) // 12)]
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += [" ".join([word() for _ in range(rng.randrange(5, 60))] + passage) for _ in range(60)]
    texts += [" ".join(passage[:rng.randrange(40, 60)]) for _ in range(25)]
    texts += texts[20:30]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("frequent_above", [50, 4])
def test_against_all_pairs(spark, frequent_above):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, n int").repartition(8)
    found = near_duplicates(spark, docs, new_run_dir(spark, "test"), frequent_above=frequent_above).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(spark, docs, new_run_dir(spark, "test")).count() == 0


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(n)) for n in (3, 50, 5000)] + ["x" * 9000 + " y", None]
    whole = [w.copy() for w in S.word_hashes(texts)]
    monkeypatch.setattr(S, "STEP_BYTES", 1000)
    parts = list(S.word_hashes(texts))
    assert all((a == b).all() for a, b in zip(whole[:3], parts[:3])) and [len(p) for p in parts] == [3, 50, 5000, 2, 0]
    assert len(np.unique(np.concatenate(whole))) == len({w for t in texts if t for w in t.split()})
