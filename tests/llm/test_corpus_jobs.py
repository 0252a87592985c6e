"""What the corpus jobs return for small made-up tables, column by column."""

import hashlib
import os
import zlib

import pytest

from fleetlabel.llm import corpus_jobs as C

#: Made-up documents and pages, odd ones included.
TEXTS = ["The quick brown fox jumps over the lazy dog near the old river bank today", None, "", "12 34", "Der schnelle braune Fuchs springt über den faulen Hund am alten Fluss",
         "word " * 1500, "<|endoftext|> inside", "The quick brown fox jumps over the lazy dog near the old river bank today"]
PAGES = [("https://www.Example.org/es/a?x=/en/1", "www.example.org", "/es/a", "example.org/es/", "block"), ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
         ("http://example.org", "example.org", "", None, "allow"), ("http://a.com/de/x#y", "a.com", "/de/x", "com/de/", "block"), ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
         ("http://my-org/", "my-org", "/", None, "allow"), (None, "", "", None, "allow"), ("example.org/es/", "", "", None, "allow"), ("http://org/", "org", "/", "org/", "allow"),
         ("http://a\n.b.org/\n", "a\n.b.org", "/\n", "org/", "allow")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "de" if i == 4 else "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    docs += [(100 + i, f"{'the house and the river' if i % 2 else 'das Haus und der Fluss'} {i}", "en" if i % 2 else "de", "web", 9) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, p[0], "") for i, p in enumerate(PAGES)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_token_counts_and_round_trips(spark, root):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {r.doc_id: r for r in C.document_token_counts(spark, root).collect()}
    trips = {r.doc_id: r for r in C.document_bpe_round_trips(spark, root).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert counts[i][1:] == (len((text or "").encode()), len(ids), len(ids) > 1024)
        assert trips[i][1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_languages(spark, root):
    found = {r.doc_id: r for r in C.document_languages(spark, root).collect()}
    assert len(found) == len(TEXTS) + 60
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].lang_pred == "und" for i in (1, 2, 3)) and found[100].lang_pred == "de" and found[101].lang_pred == "en"


def test_copies(spark, root):
    found = {r.doc_id: r for r in C.document_copies(spark, root).collect()}
    assert (found[0].keep_id, found[0].group_size, found[0].kept) == (7, 2, False) and found[7].kept
    assert (found[1].keep_id, found[2].kept) == (2, True) and found[5].text_sha256 == hashlib.sha256(TEXTS[5].encode()).hexdigest()
    near = {r.doc_id: r for r in C.document_near_duplicates(spark, root).collect()}
    assert near[7].component_id == 0 and (near[1].n_shingles, near[1].component_id) == (0, 1) and near[5].n_shingles == 1


def test_page_verdicts(spark, root):
    found = sorted(C.page_url_verdicts(spark, root).collect())
    assert [tuple(r) for r in found] == [(i, *p[1:]) for i, p in enumerate(PAGES)]
