"""Token counts by rank-synchronous merging over ragged arrays.

All pre-tokens that a batch of texts brings up for the first time are laid end to end in one
numpy array of symbols.  In each step every pre-token finds its lowest-ranked adjacent pair, and
all pre-tokens apply theirs at once; finished ones leave the array.  What survives of a
pre-token is its number of tokens.  Ranks of a merged symbol's own pairs are always higher than
its own, so merging all places of the lowest pair together gives the tokenizer's result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlabel.llm.byte_bpe import Vocabulary, load_vocabulary
from fleetlabel.llm.worker_slot import hold

_NO_PAIR = np.int64(1 << 40)


class PairRanks:
    """Vectorised (left, right) -> (rank, merged id) lookup: one probe into a hash-ordered table."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([(a << 32) | b for a, b in merges], np.uint64)
        order = np.argsort(pairs)
        values = np.array(list(merges.values()), np.int64).reshape(-1, 2)[order]
        self.pairs = np.append(pairs[order], np.uint64(2**64 - 1))
        self.ranks = np.append(values[:, 0], _NO_PAIR)
        self.merged = np.append(values[:, 1], -1)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        at = np.searchsorted(self.pairs, wanted)
        hit = self.pairs[at] == wanted
        return np.where(hit, self.ranks[at], _NO_PAIR), np.where(hit, self.merged[at], -1)


def surviving_symbols(pieces: list[bytes], byte_ids: np.ndarray, table: PairRanks) -> np.ndarray:
    """Number of tokens of each piece."""
    counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
    result = counts.copy()
    symbols = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), counts)
    rank, merged = np.full(len(symbols), _NO_PAIR), np.full(len(symbols), -1)
    stale = np.flatnonzero(owner[:-1] == owner[1:])  # places whose pair must be looked up
    while len(symbols):
        if len(stale):
            rank[stale], merged[stale] = table.find(symbols[stale], symbols[stale + 1])
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(rank, starts)
        result[owner[starts]] = sizes
        live = lowest < _NO_PAIR
        if not live.all():
            keep = np.repeat(live, sizes)
            symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
            lowest, sizes = lowest[live], sizes[live]
            if not len(symbols):
                break
        chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # Equal neighbours (a a a) overlap: of each run of adjacent places every second one merges.
        run = np.append(True, np.diff(chosen) != 1)
        if not run.all():
            first = np.flatnonzero(run)
            offset = np.arange(len(chosen)) - np.repeat(first, np.diff(np.append(first, len(chosen))))
            chosen = chosen[offset % 2 == 0]
        symbols[chosen] = merged[chosen]
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        place = np.cumsum(stays) - 1
        symbols, owner, rank, merged = symbols[stays], owner[stays], rank[stays], merged[stays]
        now = place[chosen]
        stale = np.unique(np.concatenate([now, now[now > 0] - 1]))
        last = np.append(owner[1:] != owner[:-1], True)
        ends = stale[last[stale]]
        rank[ends], merged[ends] = _NO_PAIR, -1
        stale = stale[~last[stale]]
    return result


class TokenCounter:
    """Counts tokens of texts; remembers the counts of up to ``remembered`` distinct pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 400_000, step_bytes: int = 4 << 20):
        self.vocabulary, self.table = vocabulary, PairRanks(vocabulary.merges)
        self.remembered, self.step_bytes = remembered, step_bytes
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [self.vocabulary.split(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        known, fresh = self.known, set()
        for pieces, _ in split:
            fresh.update(pieces)
        fresh = [p for p in fresh if p not in known]
        encoded = [p.encode() for p in fresh]
        start = size = 0
        for end, piece in enumerate(encoded, 1):
            size += len(piece)
            if size >= self.step_bytes or end == len(encoded):
                known.update(zip(fresh[start:end], surviving_symbols(encoded[start:end], self.vocabulary.byte_ids, self.table).tolist()))
                start, size = end, 0
        return [sum(map(known.__getitem__, pieces)) + len(special) for pieces, special in split]


def _counter(vocabulary_path: str) -> TokenCounter:
    """One per Python worker, so what it remembers serves all tasks of a job."""
    return hold(("counter", vocabulary_path), lambda: TokenCounter(load_vocabulary(vocabulary_path)))


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """(start, texts) of consecutive slices of about ``most_bytes``; NULL becomes empty."""
    start, size, out = 0, 0, []
    for i, text in enumerate(texts):
        out.append(text.as_py() or "")
        size += len(out[-1])
        if size >= most_bytes:
            yield start, out
            start, size, out = i + 1, 0, []
    if out:
        yield start, out


def with_token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per row: ``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are counted whole, as the ``tokenizers`` library encodes them without added special
    tokens; special strings inside a text count as one token.  NULL and empty texts have 0 bytes
    and 0 tokens.  Repeated rows give repeated results; other columns are not read.  The
    vocabulary file must exist under the same path on every executor.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_path)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counter.count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column))
