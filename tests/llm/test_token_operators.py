"""Token counts and the BPE codec agree with the tokenizers library."""

import gc
import hashlib
import itertools
import os
import random
import weakref

import pytest
from tokenizers import Tokenizer

from fleetlabel.llm import bpe_codec, token_counts
from fleetlabel.llm.corpus_jobs import CODEC_BYTES

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random letters of many scripts, white space, long runs, control strings."""
    rng = random.Random(5)
    letters = [chr(c) for c in [*range(9, 14), *range(32, 127), *range(0xA0, 0x250), *range(0x3041, 0x3097), 0x1F600, 0x301]]
    made = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(400)]
    made += ["".join(rng.choices("the andi's \n12", k=rng.randrange(300))) for _ in range(200)]
    return [None, "", " ", "a" * 20_000, "ab" * 3_000, "x<|endoftext|><|endoftext|> y", "<|endoftext|>", *made, *made[:20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``n_tokens``, ``id`` and ``token_ids`` clash with names the operators use.
    return spark.createDataFrame([(i, t, 7, "x", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, id string, token_ids string")


@pytest.fixture(scope="module")
def expected(texts):
    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts(docs, texts, expected):
    rows = {r.doc_id: r for r in token_counts.with_token_counts(docs, PATH).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == [len(e) for e in expected]
    assert [rows[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_encode_and_decode(docs, texts, expected):
    encoded = bpe_codec.encode_texts(docs, PATH)
    rows = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert [rows[i] for i in range(len(texts))] == expected
    back = {r.doc_id: r.text for r in bpe_codec.decode_ids(encoded, PATH).collect()}
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_digests(docs, texts, expected):
    rows = {r.doc_id: r for r in bpe_codec.round_trip_digests(docs, PATH).collect()}
    for i, (text, ids) in enumerate(zip(texts, expected)):
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(docs):
    assert token_counts.with_token_counts(docs.limit(0), PATH).count() == 0
    assert bpe_codec.encode_texts(docs.limit(0), PATH).count() == 0


def test_common_words_are_remembered_among_many_rare_ones():
    """A word that comes up again and again is encoded once, though rare ones fill the memory many times over."""
    encoder = bpe_codec.Encoder(token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 100_000)
    encoded = []
    encode_piece = encoder.encode_piece
    encoder.encode_piece = lambda piece: encoded.append(piece) or encode_piece(piece)
    rng = random.Random(6)
    for _ in range(2_000):
        encoder.encode("common " + "".join(rng.choices("abcdefgh", k=12)))
    assert encoded.count(b"common") == 1 and len(encoded) > 2_000


def test_a_large_vocabulary_of_words_is_encoded_once():
    """With the memory that round trips get, 100,000 made-up words that keep coming back are encoded once each."""
    encoder = bpe_codec.Encoder(bpe_codec.load_vocabulary(PATH), CODEC_BYTES)
    encoded = []
    encode_piece = encoder.encode_piece
    encoder.encode_piece = lambda piece: encoded.append(piece) or encode_piece(piece)
    words = [f" {''.join(w)}" for w in itertools.islice(itertools.product("kateri", repeat=7), 100_000)]
    for _ in range(3):
        for start in range(0, len(words), 1_000):
            encoder.encode("".join(words[start:start + 1_000]))
    assert len(encoded) == len(words)


def test_an_unused_encoder_is_freed_at_once():
    """Workers make their next model only after the last one has gone, without waiting for a garbage collection."""
    encoder = bpe_codec.Encoder(bpe_codec.load_vocabulary(PATH))
    encoder.encode("some words")
    gone = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()
