"""Surrogates keep form, distinctness and coreference, and leave other text alone."""

import re

import regex
from pyspark.sql import functions as F

from fleetlabel.llm.surrogates import FIRST_NAMES, PATTERN, Surrogates, _luhn, count_collisions, replace_all, with_surrogates

KEY = b"made up for the test"
#: Personal data and credentials below are made up for the test.
TEXT = ('Write to Jo.Doe7@mail3.example.com or jo.doe7@mail3.example.com, call +1 (614) 555-8001 or +1 614-555-8001, from 84.27.175.186. '
        'Card 4111 1111 1111 1111, no card 9807915762804490. token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" Mr. Paul Smith met Frau Anna Müller.')


def test_forms_are_kept():
    new, found = replace_all(TEXT, KEY)
    kinds = [(e["kind"], e["original"], e["surrogate"]) for e in found]
    assert [k for k, *_ in kinds] == ["email", "email", "phone", "phone", "ip", "card", "card", "secret", "name", "name"]
    assert all(a != b and new[e["start"]:].startswith(b) for (_, a, b), e in zip(kinds, found))
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[0-9]", "0", s))
    assert kinds[0][2] == kinds[1][2] and shape(kinds[0][2]) == shape("jo.doe7@mail3.example.com")
    assert re.sub(r"\D", "", kinds[2][2]) == re.sub(r"\D", "", kinds[3][2]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", kinds[2][2])
    assert _luhn(kinds[5][2].replace(" ", "")) and not _luhn(kinds[6][2]) and re.fullmatch("[0-9a-f]{40}", kinds[7][2])
    assert kinds[8][2].split()[0] in FIRST_NAMES["latin", "m"] and kinds[9][2].split()[0] in FIRST_NAMES["latin", "f"]
    assert regex.fullmatch(r"\p{Lu}\p{Ll}+", kinds[9][2].split()[1])


def test_permutations_are_one_to_one():
    s = Surrogates(KEY)
    for size in (2, 10, 16, 97, 1000):
        assert sorted(s.permute(i, size, "x") for i in range(size)) == list(range(size))
    assert len({s.digits(f"{i:04d}", "card") for i in range(10_000)}) == 10_000


def test_over_a_table(spark):
    rows = [(i, f"Mail u{i % 700}@site{i % 7}.example.org or +1 (555) {i % 900:03d}-{i:04d}; 10.0.{i % 256}.{i % 99}", "x") for i in range(3000)]
    plain = [(9001, None, "x"), (9002, "", "x"), (9003, "In 2024, 3.14 and 1,000 of 12: v1.2.3 at 10:30.", "x"), (9004, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows + plain + rows[:3], "doc_id long, text string, entities string").select("doc_id", "text", with_surrogates(KEY).alias("new"))
    out = docs.select("doc_id", "text", F.col("new.text").alias("new"), "new.entities").collect()
    assert all(r.new == r.text and r.entities == [] for r in out if r.doc_id > 9000)
    assert all(len(r.entities) == 3 and not any(e.original in r.new for e in r.entities) for r in out if r.doc_id < 9000)
    assert count_collisions(docs.select("new.entities")).count() == 0
    assert docs.limit(0).count() == 0


#: People and numbers made up for the test, in the forms they are written in.
PEOPLE = """John Smith|Mary Brown|Pierre Dupont|Jürgen Klein|Katarzyna Nowak|Giulia Rossi|Miguel de la Cruz|Vincent van Berg|John F. Miller|Jean-Luc Moreau|Siobhan O'Neill|Ian McGregor|Mary Ann Lee|Дмитрий
Соколов|Наталья Петрова|Emma Wilson|Lars Eriksson|Mehmet Yılmaz|Priya Sharma|Ahmed Hassan|Chloé Lefèvre|Carlos García|Ulrike Schäfer|Hannah Clark|Tyrone Banks|Hiroshi Tanaka|Joana Silva|Pekka Virtanen|Zoltán Nagy|Sergey Ivanov|Brigitte
Lambert|Olivia Jones|Wolfgang Huber|Lucía Fernández|Matteo Ricci|Agnieszka Wójcik|Kevin Murphy|Stephanie Meyer|Nicolas Girard|Екатерина Смирнова""".replace("\n", " ").split("|")
PHONES = """+49 30 12 34 56|+33 6 12 34 56 78|+33 (0)6 12 34 56 78|+33612345678|+1 614 555 8001|+1 (614) 555-8001|(614) 555-8001|614-555-8001|+44 20 7946 0958|+45 12 34 56 78|+7 912 345-67-89|+39 06 1234 5678|+358 9 123 456|+34 612 345 678""".split("|")


def test_labelled_texts():
    hidden = lambda value, kind: [e["original"] for e in replace_all(f"then we met {value} in town", KEY)[1] if e["kind"] == kind] == [value]
    assert [p for p in PHONES if not hidden(p, "phone")] == []
    assert sum(hidden(p, "name") for p in PEOPLE) >= 0.85 * len(PEOPLE)


def test_texts_that_are_not_searched_hold_nothing():
    for value in ["Call +49 30 12 34 56 today", *PEOPLE, *PHONES, *re.split(r"[,;] | (?=[a-z])", TEXT)]:
        assert len(replace_all(value, KEY)[1]) == len(list(PATTERN.finditer(value))), value


def test_a_number_keeps_its_surrogate_in_other_punctuation():
    new = {re.sub(r"\D", "", replace_all(f"call {p} today", KEY)[0]) for p in ("+33 6 12 34 56 78", "+33612345678", "+336 1234-5678")}
    assert len(new) == 1 and new.pop().startswith("33")


def test_each_first_name_has_one_group():
    names = [n for group in FIRST_NAMES.values() for n in group]
    assert len(names) == len(set(names))
