"""Packing against exhaustive search on small cases, and pieces against the tokenizer library."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from fleetlabel.llm.packing import WordEncoder, _Stock, fixed_fillings, pack_documents, plan_fillings
from fleetlabel.session import new_run_dir


def _fewest(sizes, capacity):
    """Exact minimum by trying every sequence for every piece."""
    sizes = sorted(sizes, reverse=True)

    @lru_cache(maxsize=None)
    def fits(i, rooms):
        return i == len(sizes) or any(fits(i + 1, tuple(sorted(rooms[:j] + (r - sizes[i],) + rooms[j + 1:])))
                                      for j, r in enumerate(rooms) if r >= sizes[i] and r not in rooms[:j])

    n = -(-sum(sizes) // capacity)
    while not fits(0, (capacity,) * n):
        n += 1
    return n


def test_fixed_fillings_lose_nothing():
    """After fixing dominant fillings, the rest still packs into the fewest sequences possible."""
    rng, fixed = random.Random(6), 0
    for _ in range(400):
        capacity = rng.choice([7, 10, 13, 20])
        sizes = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 10))]
        stock = _Stock(Counter(sizes))
        used = fixed_fillings(stock, capacity)
        rest = [s for s, n in stock.counts.items() for _ in range(n)]
        assert sum(t for _, t in used) + (_fewest(rest, capacity) if rest else 0) == _fewest(sizes, capacity)
        fixed += len(sizes) - len(rest)
    assert fixed > 400


def test_every_piece_gets_a_place():
    rng = random.Random(7)
    for capacity in (5, 64, 2048):
        counts = {s: rng.choice([1, 2, 3, 50, 10**9]) for s in rng.sample(range(1, capacity + 1), min(capacity, 300))}
        plan = plan_fillings(counts, capacity)
        placed = Counter()
        for filling, times in plan:
            assert times > 0 and sum(s * n for s, n in filling) <= capacity
            for s, n in filling:
                placed[s] += n * times
        assert placed == Counter(counts) and len(plan) < 10 * capacity
    assert plan_fillings({}, 2048) == []


def test_words_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rng = WordEncoder(path, remembered_bytes=20_000), random.Random(8)
    pieces = ["a", "B", "'s", "'T", "<|endoftext|>", "<|startoftext|>", "<|", "12", "é", "é", "́", "ΑΣ", "İ", "中文", "한", "🙂", "‍", "-", "_",
              " ", " ", " ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "\0"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("copies", [1, 30])
def test_pieces_of_documents(spark, copies):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    texts = [None, "", " \n", *[" ".join(rng.choices(["red", "Blue", "unbelievably", "x1"], k=rng.choice([1, 5, 20, 60, 200]))) for _ in range(60)]]
    texts += [texts[8]] * copies
    rows = list(enumerate(texts)) + [(4, texts[4]), (None, "no key")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, length int, id int").repartition(5)
    found = pack_documents(spark, docs, path, new_run_dir(spark, "test"), capacity=64).collect()
    encoder = WordEncoder(path)
    expected = []
    for i, t in rows:
        ids = encoder.encode(t or "") + bytes(4)
        expected += [(i, p, s // 4, len(ids[s:s + 256]) // 4, zlib.crc32(ids[s:s + 256])) for p, s in enumerate(range(0, len(ids), 256))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == Counter(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / 64 + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_run_dir(spark, "test")).collect() == []


def test_words_share_their_stems():
    """Forms of a word that differ in capitals and marks are encoded once, and all words as the library does."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = encoder.tokenizer
    rng = random.Random(4)
    # Made up: plain words, and characters that change when they are normalised or split.
    texts = ["Word word, WORD! Über über; été.", *("".join(rng.choices("aAbrétßÀ.,!?'<|>1 \ńµİΣς-", k=12)) for _ in range(3000))]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    encoder.tokenizer = None  # plain words need the model alone
    assert np.frombuffer(encoder.encode(texts[0]), "<u4").tolist() == expected[0]
    assert "word" in encoder.stems and "WORD!" not in encoder.stems
    encoder.tokenizer = library
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == expected
