"""Language identification learns from labelled rows and holds up on rows it has not seen."""

import random

from fleetlabel.llm.language_id import fit_language_model, identify_language

#: Invented syllables, one set per made-up language.
SYLLABLES = {"aa": ["ka", "to", "ri", "mu", "ne"], "bb": ["sch", "ung", "ber", "ein", "lich"], "cc": ["éau", "oi", "tre", "ment", "ri"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, rng.randrange(4, 60)), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=900))]
    odd = [(10_000, None, "aa", "x"), (10_001, "", None, "x"), (10_002, "12 + 3 = ... ", "bb", "x"), (10_003, "漢字", None, "x"),
           (10_004, "Kato RIMU " * 20_000, None, "x")]
    docs = spark.createDataFrame(rows + odd + rows[:5], "doc_id long, text string, lang string, score string")
    model = fit_language_model(docs.filter("doc_id % 3 > 0"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", identify_language(model).alias("f")).collect()}
    unseen = [(i, lang) for i, _, lang, _ in rows if i % 3 == 0]
    assert sum(found[i].lang_pred == lang for i, lang in unseen) >= 0.97 * len(unseen)
    assert [found[i].lang_pred for i in (10_000, 10_001, 10_002)] == ["und"] * 3
    assert found[10_003].lang_pred in SYLLABLES and found[10_004].lang_pred == "aa"
    assert all(0 <= f.score <= 1 for f in found.values())


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "kato", None)], "doc_id long, text string, lang string")
    assert docs.select(identify_language(fit_language_model(docs)).alias("f")).first().f.lang_pred == "und"
    assert docs.limit(0).select(identify_language(fit_language_model(docs.limit(0)))).count() == 0
