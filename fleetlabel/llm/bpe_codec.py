"""Exact BPE encoding in linear time by backtracking, and decoding through an offset table.

The encoder walks a pre-token from left to right and takes the longest vocabulary entry that an
Aho-Corasick automaton finds at each place.  A token may follow another only if BPE would never
merge across the boundary between them; this depends on the two tokens alone.  When the longest
entry does not fit, the next shorter one is tried, and when none fits, the walk steps back and
shortens the token before.  A bit per place remembers dead ends, so no place is solved twice.
The chain of compatible tokens that covers the pre-token is unique: it is the BPE encoding.

Decoding copies byte ranges out of one buffer that holds all tokens end to end.
"""

from __future__ import annotations

import hashlib
import weakref
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlabel.llm.byte_bpe import Vocabulary, load_vocabulary
from fleetlabel.llm.token_counts import text_slices
from fleetlabel.llm.worker_slot import hold


#: More makes a worker larger and spares it work on words that are neither common nor rare.
REMEMBERED_BYTES = 32 << 20


class _Remembered(dict[str, bytes]):
    """Pre-token -> ids as bytes; what is missing comes from the encoder and is kept.

    The encoder is referred to weakly, so that it is freed as soon as its worker lets go of it."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.size = weakref.proxy(encoder), 0

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.encoder.recall(piece)
        self.size += 2 * len(piece) + len(ids) + 200
        return ids


class Encoder:
    """Text -> token ids.  What it remembers of pre-tokens and of token pairs takes about ``remembered_bytes`` each.

    Pre-tokens are remembered in two halves.  When the newer one is full the older one is dropped, and a pre-token
    that is met again moves to the newer one.  So common pre-tokens stay, however many rare ones come by."""

    def __init__(self, vocabulary: Vocabulary, remembered_bytes: int = REMEMBERED_BYTES):
        self.vocabulary, self.remembered_bytes = vocabulary, remembered_bytes
        self.known = _Remembered(self)
        self.older: dict[str, bytes] = {}
        self.merges = vocabulary.merges
        # How each token came about: (rank, left part, right part); single bytes have rank -1.
        self.born = {merged: (rank, *pair) for pair, (rank, merged) in reversed(self.merges.items())}
        self.born |= {int(i): (-1, int(i), int(i)) for i in vocabulary.byte_ids}
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        reachable = {vocabulary.tokens[i].decode("latin-1"): i for i in self.born}
        for text, i in reachable.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        #: token -> the next shorter token that starts it, or -1
        self.shorter = {i: next((reachable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in reachable), -1)
                        for t, i in reachable.items()}
        self.length = [len(t) for t in vocabulary.tokens]
        self.longest = max(map(len, reachable))

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` apart when they meet.

        The merges that built both tokens are undone, latest first.  If at some moment the two
        pieces at the boundary could have merged earlier than the merge just undone, BPE would
        have done so.  Of equal ranks the left place merges first.
        """
        limit = (1 << 40, 0)
        while True:
            merge = self.merges.get((left, right))
            # A merge at the boundary stands right of any place in ``left`` and left of any in ``right``.
            if merge and (merge[0], 1) < limit:
                return False
            rank_left, rank_right = self.born[left][0], self.born[right][0]
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                limit, left = (rank_left, 0), self.born[left][2]
            else:
                limit, right = (rank_right, 2), self.born[right][1]

    def encode_piece(self, piece: bytes) -> list[int]:
        text, end = piece.decode("latin-1"), len(piece)
        # Only as much text as the longest token is searched, so a step costs the same in a word of any length.
        longest, reach, shorter, length, fits = self.automaton.iter_long, self.longest, self.shorter, self.length, self.fits
        ids: list[int] = []
        dead = bytearray(end + 1)
        at, token = 0, next(longest(text[:reach]))[1]
        while True:
            after = at + length[token]
            ok = not dead[after]
            if ok and ids:
                pair = ids[-1] << 32 | token
                ok = fits.get(pair)
                if ok is None:
                    if len(fits) * 120 > self.remembered_bytes:
                        fits.clear()
                    ok = fits[pair] = self.compatible(ids[-1], token)
            if ok:
                ids.append(token)
                if after == end:
                    return ids
                at, token = after, next(longest(text[after:after + reach]))[1]
                continue
            token = shorter[token]
            while token < 0:  # nothing fits here: shorten the token before
                dead[at] = 1
                token = ids.pop()
                at -= length[token]
                token = shorter[token]

    def recall(self, piece: str) -> bytes:
        """The ids of a pre-token that is not in the newer half."""
        ids = self.older.pop(piece, None)
        return array("I", self.encode_piece(piece.encode())).tobytes() if ids is None else ids

    def encode(self, text: str) -> np.ndarray:
        pieces, special = self.vocabulary.split(text)
        if self.known.size > self.remembered_bytes // 2:
            self.older, self.known = self.known, _Remembered(self)
        known = self.known
        if not special:
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)
        parts, start = [], 0
        for at, i in special:
            parts += [*map(known.__getitem__, pieces[start:at]), np.uint32(i).tobytes()]
            start = at
        return np.frombuffer(b"".join([*parts, *map(known.__getitem__, pieces[start:])]), np.uint32)


class Decoder:
    """Token ids -> text.  ``offsets[i]`` to ``offsets[i + 1]`` are the bytes of token ``i``."""

    def __init__(self, vocabulary: Vocabulary):
        self.offsets = np.cumsum([0, *map(len, vocabulary.tokens)])
        self.bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        source = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[source].tobytes().decode("utf-8", "replace")


def codec(vocabulary_path: str, remembered_bytes: int) -> tuple[Encoder, Decoder, list[str]]:
    """Encoder, decoder and all ids in decimal; one set per Python worker, so what it remembers serves all tasks of a job."""
    def make() -> tuple[Encoder, Decoder, list[str]]:
        vocabulary = load_vocabulary(vocabulary_path)
        return Encoder(vocabulary, remembered_bytes), Decoder(vocabulary), [str(i) for i in range(len(vocabulary.tokens))]

    return hold(("codec", vocabulary_path, remembered_bytes), make)


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per row: ``id_column`` and ``token_ids`` (array of int), the tokenizer's exact encoding.

    Special strings inside a text become their own id; none are added.  NULL and empty texts
    give an empty array.  Repeated rows give repeated results; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _, _ = codec(vocabulary_path, REMEMBERED_BYTES)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids = [encoder.encode(t) for t in texts]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], ["id", "token_ids"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column))


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``encode_texts``: ``id_column`` and ``text``, special strings included.

    A NULL array gives an empty text; bytes that are not UTF-8 become the replacement character.
    """
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decoder, _ = codec(vocabulary_path, REMEMBERED_BYTES)
        for batch in batches:
            lists = batch.column(1)
            texts = [decoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return (encoded.select(F.col(id_column).alias("id"), "token_ids")
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column))


def round_trip_digests(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id",
                       remembered_bytes: int = REMEMBERED_BYTES) -> DataFrame:
    """Per row: ``id_column``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Encodes and decodes each text in one pass, so neither ids nor decoded texts leave the task.
    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256`` the decoded text
    in UTF-8.  Odd rows are treated as in ``encode_texts``.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, decimal = codec(vocabulary_path, remembered_bytes)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                counts, of_ids, of_texts = [], [], []
                for t in texts:
                    ids = encoder.encode(t)
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                    of_texts.append(hashlib.sha256(decoder.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_texts)],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_column))
