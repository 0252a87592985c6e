"""Containment search against comparing every document with every test item."""

import random

from fleetlabel.llm.contamination import find_contaminated
from fleetlabel.session import new_run_dir


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_against_all_pairs(spark):
    """Invented words: items planted whole, edited or cut in documents of all lengths."""
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(n)]
    items = [words(n) for n in (3, 5, 6, 9, 15, 20, 33, 40, 64, 150) for _ in range(3)]
    docs = [None, "", "x y", " ".join(items[0]), " ".join(items[0]) + " more words after it here"]
    for item in items * 4:
        planted = list(item)
        for _ in range(rng.choice([0, 0, 1, 1, 3])):
            planted[rng.randrange(len(planted))] = "edit"
        planted = planted[:rng.choice([len(planted), len(planted), len(planted) * 9 // 10, len(planted) // 2])]
        before, after = words(rng.choice([0, 7, 300, 4000])), words(rng.choice([0, 50, 2000]))
        docs.append(" ".join(before + [w.upper() for w in planted] + after))
    docs += [" ".join(words(200)) for _ in range(30)]
    items = [(i, " ".join(t), "z") for i, t in enumerate(items)] + [(100, None, "z"), (101, "", "z")]
    expected = {(d, i) for d, t in enumerate(docs) for i, q, _ in items if _set(q) and 100 * len(_set(q) & _set(t)) >= 80 * len(_set(q))}
    # ``part`` and ``value`` clash with names the operator uses; two rows are repeated.
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(docs)] + [(9, docs[9], 0, 0)], "doc_id long, text string, part int, value int")
    bench = spark.createDataFrame(items + items[:1], "item_id long, text string, size string")
    found = find_contaminated(spark, frame, bench, new_run_dir(spark, "test")).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected
    assert find_contaminated(spark, frame, bench.limit(0), new_run_dir(spark, "test")).count() == 0
    assert find_contaminated(spark, frame.limit(0), bench, new_run_dir(spark, "test")).count() == 0
