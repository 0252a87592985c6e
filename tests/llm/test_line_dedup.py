"""Repeated lines against comparing every pair of lines."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlabel.llm import line_dedup
from fleetlabel.llm.line_dedup import drop_lines, repeated_lines
from fleetlabel.session import new_run_dir


def test_against_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=rng.randrange(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 12, 40, 300]))) for _ in range(25)]
    lines = []
    for _ in range(160):
        line = rng.choice(base).split(" ")
        if rng.random() < 0.4 and len(line) > 3:
            line[rng.randrange(len(line))] = rng.choice(words)
        lines.append(rng.choice(["", " "]) + rng.choice([str.upper, str])(" ".join(line)) + rng.choice(["", " 12", " 7"]))
    docs = [(i, "\n".join(lines[4 * i:4 * i + 4] + [""]), "x") for i in range(40)] + [(90, None, "x"), (91, "", "x"), (92, "\n\n", "x"), (93, " ".join(f"w{chr(97 + i % 26)}{i // 26 % 26 * 'x'}{i // 676 * 'y'}" for i in range(33_000)), "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, line string")

    norm = lambda s: re.sub(r"\s+", " ", re.sub(r"\d+", "0", s.lower())).strip()
    places = [(i, n, norm(line)) for i, text, _ in docs if text for n, line in enumerate(text.split("\n")) if norm(line)]
    distinct = sorted({p[2] for p in places if len(p[2]) < 10_000})
    table = spark.createDataFrame([(d,) for d in distinct], "x string")
    near = table.join(table.toDF("y"), F.expr("x < y AND levenshtein(x, y) * 100 <= 20 * greatest(length(x), length(y))")).collect()
    name = {d: d for d in [p[2] for p in places]}

    def find(x):
        while name[x] != x:
            x = name[x]
        return x

    for a, b in near:
        name[find(a)] = find(b)
    groups = defaultdict(list)
    for i, n, line in places:
        groups[find(line)].append((i, n))
    expected = {(*p, *min(g)) for g in groups.values() for p in g if p != min(g)}
    repeated = repeated_lines(spark, frame, new_run_dir(spark, "test"))
    assert {tuple(r) for r in repeated.collect()} == expected and len(groups) < len(set(name))

    drop = {e[:2] for e in expected}
    texts = {r.doc_id: r.text for r in drop_lines(frame, repeated).collect()}
    assert texts == {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in drop) for i, t, _ in docs}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines(spark, docs, new_run_dir(spark, "test")).count() == 0


def test_large_family_of_similar_lines(spark, monkeypatch):
    """Trying lines against one head first gives the groups that comparing all pairs gives."""
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") * rng.randrange(1, 9) + rng.choice("xyz") for _ in range(200)] for _ in range(2)]
    docs = []
    for i in range(70):
        words = list(base[i % 2])
        words[rng.randrange(200)] = f"q{'r' * i}"
        docs.append((i, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = lambda: {tuple(r) for r in repeated_lines(spark, frame, new_run_dir(spark, "test")).collect()}
    stars = found()
    monkeypatch.setattr(line_dedup, "CROWDED_ABOVE", 1000)
    assert stars == found() and len(stars) > 50


def test_similar_lines_of_every_length(spark):
    """One word in each copy is another one; nearly all copies must be found."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 8)))
    docs = []
    for size in [6, 8, 12, 20, 40, 80, 400] * 30:
        line = [word() for _ in range(size)]
        copy = list(line)
        copy[rng.randrange(size)] = word()
        docs += [(len(docs), " ".join(line)), (len(docs) + 1, " ".join(copy))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    close = {r.i for r in spark.createDataFrame([(i, docs[i][1], docs[i + 1][1]) for i in range(0, len(docs), 2)], "i long, x string, y string")
             .filter("levenshtein(x, y, cast(greatest(length(x), length(y)) * 0.2 as int)) >= 0").select("i").collect()}
    found = {r.keep_id for r in repeated_lines(spark, frame, new_run_dir(spark, "test")).collect()}
    by_size = {}
    for i in close:
        by_size.setdefault(docs[i][1].count(" ") + 1, []).append(i in found)
    print({k: (sum(v), len(v)) for k, v in sorted(by_size.items())})
    assert found <= close and all(sum(v) >= 0.95 * len(v) for v in by_size.values())


def test_near_copies_of_a_very_long_line(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(17_000)]
    docs = [(1, " ".join(words)), (2, " ".join([*words[:500], "other", *words[501:]]))]
    found = repeated_lines(spark, spark.createDataFrame(docs, "doc_id long, text string"), new_run_dir(spark, "test"))
    assert [tuple(r) for r in found.collect()] == [(2, 0, 1, 0)]


def test_similar_lines_in_a_crowded_block(spark, monkeypatch):
    """Similar lines are found although all they share is one run that many other lines have too."""
    rng = random.Random(11)
    docs = []
    for _ in range(40):
        line = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(30)]
        docs += [(len(docs), " ".join(line)), (len(docs) + 1, " ".join([*line[:12], "other", *line[13:]]))]
    monkeypatch.setattr(line_dedup, "blocks", lambda: F.expr("array(1L)"))
    found = repeated_lines(spark, spark.createDataFrame(docs, "doc_id long, text string"), new_run_dir(spark, "test"))
    assert {tuple(r) for r in found.collect()} == {(i + 1, 0, i, 0) for i in range(0, len(docs), 2)}


def test_large_tables_are_freed(spark):
    """What the result does not need is gone from the work folder before the result is read."""
    work = new_run_dir(spark, "test")
    found = repeated_lines(spark, spark.createDataFrame([(1, "one line of text that comes twice"), (2, "one line of text that comes twice")], "doc_id long, text string"), work)
    kept = spark._jvm.org.apache.hadoop.fs.Path(work)
    names = {f.getPath().getName() for f in kept.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(kept)}
    assert "places" in names and not names & {"lines", "texts"}
    assert [tuple(r) for r in found.collect()] == [(2, 0, 1, 0)]
