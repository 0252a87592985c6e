"""Golomb-coded fingerprint exchange: which values occur in many places, for few bytes each.

Each partition sorts its fingerprints and sends them to their owners, one range of values per
owner, as Rice-coded gaps (a Golomb code whose parameter is a power of two).  The owner adds up
what it receives and answers each message with a bitmap of the fingerprints that occur often
enough.  Messages are written to the shared work folder, so the sender's list that a bitmap
refers to is fixed even when a task has to run again.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm.worker_slot import let_go

#: Values that a partition gathers before it sends them.
SEND_AT = 1_000_000
#: Values that one owner should receive at most, on average.
PER_OWNER = 2_000_000


def encode_sorted(values: np.ndarray) -> bytes:
    """Rice-code ascending distinct unsigned integers."""
    n = len(values)
    if not n:
        return struct.pack("<IB", 0, 0)
    gaps = np.diff(values, prepend=values[:1] * 0).astype(np.uint64)
    k = max(0, int(math.log2(max(1, int(values[-1]) // n))))
    ones = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1, np.uint8)
    unary[ones] = 1
    rest = ((gaps[:, None] >> np.arange(k - 1, -1, -1, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    high = np.packbits(unary).tobytes()
    return struct.pack("<IBI", n, k, len(high)) + high + np.packbits(rest.ravel()).tobytes()


def decode_sorted(data: bytes) -> np.ndarray:
    n, k = struct.unpack_from("<IB", data)
    if not n:
        return np.empty(0, np.uint64)
    size, = struct.unpack_from("<I", data, 5)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, size, 9)))[:n]
    gaps = (np.diff(ones, prepend=-1) - 1).astype(np.uint64)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=9 + size))[:n * k].reshape(n, k)
    for j in range(k):
        gaps = (gaps << np.uint64(1)) | bits[:, j]
    return np.cumsum(gaps, dtype=np.uint64)


def fingerprint_bits(values: int, spare: int) -> int:
    """Width at which ``values`` distinct values share a fingerprint about once in 2^``spare``."""
    return min(48, max(16, math.ceil(math.log2(values + 1)) + spare))


def _messages(chunks: Iterable[np.ndarray], bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    sent = 0
    waiting: list[np.ndarray] = []

    def send() -> pa.RecordBatch:
        nonlocal sent
        values, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        owner = ((values * np.uint64(owners)) >> np.uint64(bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        rows = [(int(o[0]), task << 20 | sent, encode_sorted(v), zlib.compress(c.astype(np.uint32).tobytes(), 1))
                for o, v, c in zip(np.split(owner, cuts), np.split(values, cuts), np.split(counts, cuts))]
        sent += 1
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                          ["owner", "sender", "vals", "counts"])

    size = 0
    for chunk in chunks:
        waiting.append(chunk)
        size += len(chunk)
        if size >= SEND_AT:
            yield send()
            size = 0
    if size:
        yield send()


def frequent_fingerprints(spark: SparkSession, rows: DataFrame, fingerprints: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
                          bits: int, expected: int, least: int, work_dir: str) -> DataFrame:
    """Distinct fingerprints (column ``fingerprint``) that occur at least ``least`` times.

    ``fingerprints`` turns a batch of ``rows`` into arrays of unsigned integers below
    2^``bits``; ``expected`` is about how many there are in all.
    """
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected // PER_OWNER + 1)
    owners = min(owners, 1 << min(16, bits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        return _messages((chunk for batch in batches for chunk in fingerprints(batch)), bits, owners)

    def mark(received: pa.Table) -> pa.Table:
        values = [decode_sorted(v.as_py()) for v in received["vals"]]
        counts = [np.frombuffer(zlib.decompress(c.as_py()), np.uint32) for c in received["counts"]]
        distinct, place = np.unique(np.concatenate(values), return_inverse=True)
        often = np.bincount(place, np.concatenate(counts), len(distinct)) >= least
        marks = np.split(often[place], np.cumsum([len(v) for v in values])[:-1])
        return pa.table([received["owner"], received["sender"], pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())],
                        ["owner", "sender", "bitmap"])

    def read_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, bitmap in zip(batch.column("vals"), batch.column("bitmap")):
                own = decode_sorted(values.as_py())
                marked = own[np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8))[:len(own)].astype(bool)]
                if len(marked):
                    yield pa.RecordBatch.from_arrays([pa.array(marked.astype(np.int64))], ["fingerprint"])

    rows.mapInArrow(send, "owner int, sender long, vals binary, counts binary").write.parquet(f"{work_dir}/messages")
    messages = spark.read.parquet(f"{work_dir}/messages")
    marks = messages.groupBy("owner").applyInArrow(mark, "owner int, sender long, bitmap binary")
    return (messages.drop("counts").join(marks, ["owner", "sender"])
            .mapInArrow(read_marks, "fingerprint long").distinct())
