"""Packing documents into training sequences: dominance reduction first, best fit for the rest.

How well texts pack depends only on how many pieces there are of each length, and there are no more
lengths than tokens in a sequence.  So pieces are counted by length, the packing is decided for
whole groups of equal pieces at once, and each piece then finds its place from its length and its
rank among the pieces of that length.  No text and no list of pieces leaves its task.

The decision starts with Martello and Toth's dominance criterion: where one small set of pieces
is at least as good a filling as every other set with the same longest piece, it is fixed for good.
What remains is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm.byte_bpe import byte_letters
from fleetlabel.llm.token_counts import text_slices
from fleetlabel.llm.worker_slot import hold

#: A filling: how many pieces of each length go into one sequence, longest first.
Filling = tuple[tuple[int, int], ...]


class _Stock:
    """Pieces left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.counts)

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            self.sizes.remove(size)

    def put(self, size: int) -> None:
        if size not in self.counts:
            insort(self.sizes, size)
        self.counts[size] = self.counts.get(size, 0) + 1

    def largest(self, room: int) -> int:
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else 0

    def smallest(self, n: int, above: int = 0) -> list[int]:
        """The ``n`` smallest pieces longer than ``above``; fewer when there are no more."""
        found: list[int] = []
        for size in self.sizes[bisect_right(self.sizes, above):]:
            found += [size] * min(n - len(found), self.counts[size])
            if len(found) == n:
                break
        return found

    def best_pair(self, room: int) -> int:
        """Most that two pieces can fill of ``room``."""
        low, high, best = 0, bisect_right(self.sizes, room) - 1, 0
        while low <= high:
            total = self.sizes[low] + self.sizes[high]
            if total > room or low == high and self.counts[self.sizes[low]] < 2:
                high -= 1
            else:
                best = max(best, total)
                low += 1
        return best


def _dominant(stock: _Stock, longest: int, capacity: int) -> list[int] | None:
    """What to add to a piece of length ``longest``, taken out of ``stock``, so that no other addition is better.

    One addition is at least as good as another when each piece, or a group of pieces, of the other can
    be exchanged for a piece of it that is no shorter."""
    room = capacity - longest
    low = stock.smallest(3)
    if not low or low[0] > room:
        return []
    first = stock.largest(room)
    if first == room or sum(low[:2]) > room or len(low) < 2:
        return [first]
    if len(low) == 3 and sum(low) <= room:
        return None  # three more pieces may fit: too many cases
    if first >= stock.best_pair(room):
        return [first]
    stock.take(first, 1)
    second = stock.largest(room - first)
    stock.put(first)
    # Of any two pieces that fit, the shorter must not exceed ``second``.
    longer = stock.smallest(2, above=second)
    return [first, second] if second and (len(longer) < 2 or sum(longer) > room) else None


def fixed_fillings(stock: _Stock, capacity: int) -> list[tuple[Filling, int]]:
    """Take every dominant filling out of ``stock``, until none is left."""
    found, changed = [], True
    while changed:
        changed = False
        for longest in reversed(list(stock.sizes)):
            while longest in stock.counts:
                stock.take(longest, 1)
                added = _dominant(stock, longest, capacity)
                stock.put(longest)
                if added is None:
                    break
                # Fewer pieces leave the criterion true, so it holds until one of these lengths runs out.
                filling = Counter([longest, *added])
                times = min(stock.counts[size] // n for size, n in filling.items())
                for size, n in filling.items():
                    stock.take(size, n * times)
                found.append((tuple(sorted(filling.items(), reverse=True)), times))
                changed = True
    return found


def best_fit(stock: _Stock, capacity: int) -> list[tuple[Filling, int]]:
    """Best fit, longest pieces first, for all pieces of a length and all equal sequences together."""
    open_at: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def add(room: int, filling: Filling, times: int) -> None:
        if times:
            if room not in open_at:
                insort(rooms, room)
            open_at.setdefault(room, []).append((filling, times))

    for size in reversed(stock.sizes):
        left = stock.counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, filling, times = capacity, (), left
            else:
                room = rooms[at]
                filling, times = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            each = room // size
            full = min(times, left // each)
            add(room - each * size, (*filling, (size, each)), full)
            left -= full * each
            if full < times and left and left < each:  # the last of them fill one more in part
                add(room - left * size, (*filling, (size, left)), 1)
                full, left = full + 1, 0
            if filling:
                add(room, filling, times - full)
    return [entry for entries in open_at.values() for entry in entries]


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings with how many sequences get each, for ``counts[length]`` pieces of each length."""
    stock = _Stock(counts)
    return fixed_fillings(stock, capacity) + best_fit(stock, capacity)


def _places(fillings: list[tuple[Filling, int]], rank_bits: int) -> np.ndarray:
    """Rows (length and first rank in one number, first sequence, offset, pieces per sequence), ascending."""
    ranks, rows, sequence = Counter(), [], 0
    for filling, times in fillings:
        offset = 0
        for size, each in filling:
            rows.append((size << rank_bits | ranks[size], sequence, offset, each))
            ranks[size] += each * times
            offset += size * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


#: Letters whose lower case, composed form and bytes follow from each letter alone, and marks that may follow a word.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")


class WordEncoder:
    """Text -> token ids through the ``tokenizers`` library, for tokenizers whose pre-tokens never hold white space.

    A text is cut at blanks and line ends, and each distinct word goes to the library once.  Where the tokenizer
    lowers letters and parts them from punctuation, as found by trying it, ``Word`` and ``word,`` share the ids of ``word``,
    which its model gives without normalising and splitting the word again."""

    def __init__(self, tokenizer_path: str, remembered_bytes: int = 160 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if len(self.tokenizer.encode("a  b\nc", add_special_tokens=False).ids) != 3:
            raise ValueError(f"{tokenizer_path}: white space must not be part of tokens")
        self.model = self.tokenizer.model
        self.byte_letters = {b: letter for letter, b in byte_letters().items()}
        self.shares_stems = self._parts_plain_words()
        self.remembered_bytes = remembered_bytes
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.size = 0

    def _parts_plain_words(self) -> bool:
        """Whether a plain word is always its lowered letters and its marks, each one pre-token in the letters that stand for bytes."""
        letters = "".join(c for c in map(chr, range(256)) if _PLAIN_WORD.fullmatch(c))
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if normalizer is None or splitter is None or any(re.fullmatch(f"[{_LETTERS}{_MARKS}]+", content) for content in added):
            return False
        found = [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(letters + _MARKS))]
        return getattr(self.model, "dropout", None) is None and found == [self._in_byte_letters(letters.lower()), _MARKS]

    def _in_byte_letters(self, text: str) -> str:
        return text if text.isascii() else text.encode().decode("latin-1").translate(self.byte_letters)

    def _stem(self, stem: str) -> bytes:
        """The ids of lowered letters, or of marks."""
        ids = self.stems.get(stem)
        if ids is None:
            ids = self.stems[stem] = array("I", [t.id for t in self.model.tokenize(self._in_byte_letters(stem))]).tobytes()
            self.size += len(stem) + len(ids) + 150
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        if self.size > self.remembered_bytes:
            self.known, self.stems, self.size = {}, {}, 0
        known = self.known
        fresh = []
        for word in set(words).difference(known):
            plain = _PLAIN_WORD.fullmatch(word) if self.shares_stems else None
            if plain is None:
                fresh.append(word)
                continue
            letters, marks = plain.groups()
            ids = self._stem(letters.lower())
            known[word] = ids + self._stem(marks) if marks else ids
            self.size += len(word) + 100 + (len(ids) + 50 if marks else 0)
        for start in range(0, len(fresh), 4096):
            part = fresh[start:start + 4096]
            for word, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()
                self.size += len(word) + len(known[word]) + 150
        return b"".join(map(known.__getitem__, words))


def _pieces(docs: DataFrame, tokenizer_path: str, text: str, key: str, capacity: int, end_id: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32, task, nth): ``nth`` counts the pieces of a length within its task."""
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = hold(("words", tokenizer_path), lambda: WordEncoder(tokenizer_path)), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows = []
                for i, t in enumerate(texts, first):
                    ids = encoder.encode(t) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        size = len(part) // 4
                        rows.append((i, piece, start // 4, size, zlib.crc32(part), task, seen[size]))
                        seen[size] += 1
                own = np.array(rows, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own[:, 0])), pa.array(own[:, 1].astype(np.int32)), *map(pa.array, own.T[2:])],
                                                 ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, work_dir: str, text: str = "text", key: str = "doc_id",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and ``end_id``; one longer than ``capacity`` is cut into pieces of that
    length, the last of which may be shorter.  Pieces of a sequence follow each other without a gap from
    offset 0.  NULL and empty texts are ``end_id`` alone.  Repeated rows are packed once each;
    an empty table gives no rows.  Other columns are not read.
    """
    _pieces(docs, tokenizer_path, text, key, capacity, end_id).write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.parquet(f"{work_dir}/pieces")
    pieces.groupBy("length", "task").count().write.parquet(f"{work_dir}/counts")
    counts = spark.read.parquet(f"{work_dir}/counts")
    fillings = plan_fillings({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    rank_bits = 62 - capacity.bit_length()
    places = spark.sparkContext.broadcast(_places(fillings, rank_bits))
    before = counts.selectExpr("length", "task", "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS before")
    kind = pieces.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        for batch in batches:
            ranked = batch.column("ranked").to_numpy()
            first, sequence, offset, each = table[np.searchsorted(table[:, 0], ranked, "right") - 1].T
            at = ranked - first
            length = batch.column("length").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence + at // each), pa.array(offset + at % each * length)],
                                             ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .select("id", "piece", "start", "length", "ids_crc32", (F.shiftleft("length", rank_bits) + F.col("before") + F.col("nth")).alias("ranked"))
            .mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumnRenamed("id", key))
