"""Ranked search against scoring every document for every item in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from fleetlabel.llm import ranked_search
from fleetlabel.llm.ranked_search import search
from fleetlabel.session import new_run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, top=10):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, b, sum(b.values())) for i, b in bags if b]
    n_docs, length = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, b, _ in held for t in b)
    found = []
    for item, text in set(items):
        scores = []
        for i, bag, n in held:
            m = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        found += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def _tables():
    rng = random.Random(12)
    words = [rng.choice(["", "É", "x"]) + "".join(rng.choices("abcdeé", k=rng.randrange(1, 5))) for _ in range(300)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "-", "\n", "_", "\x7f"]) for w in rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.choice([1, 3, 30, 200, 3000]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(5, "again"), (None, docs[9][1]), (2000, None), (2001, ""), (2002, " .;"), (2003, "e " * 1000), (2004, "only once")]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(60)] + [(100, docs[7][1]), (101, None), (102, "?!"), (103, "Once"), (104, "absent words"), (0, "e e e"), (None, "once")]
    return docs, items + items[:2]


@pytest.mark.parametrize("batch_terms, broadcast_rows", [(1_000_000, 1_000_000), (400, 0)])
def test_against_every_document(spark, monkeypatch, batch_terms, broadcast_rows):
    monkeypatch.setattr(ranked_search, "BATCH_TERMS", batch_terms)
    monkeypatch.setattr(ranked_search, "BROADCAST_ROWS", broadcast_rows)
    docs, items = _tables()
    if batch_terms < 1000:
        items = items[-14:]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, query int, id int").repartition(6)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = [tuple(r) for r in search(spark, frame, asked, new_run_dir(spark, "test")).collect()]
    assert sorted(found, key=str) == _expected(docs, items)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "...")], [(1, "a")]), ([(1, "b")], [(1, "a"), (2, None)])])
def test_tables_without_a_match(spark, docs, items):
    found = search(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), new_run_dir(spark, "test"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
