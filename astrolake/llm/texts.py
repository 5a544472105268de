"""Bounded passes over whole texts, and words as 64-bit hashes computed with NumPy.

Texts reach Python workers as Arrow batches and are handled in slices of about a megabyte
(a longer text is a slice of its own), so memory follows the slice and not the partition.
A slice is one byte array; words are spans of it that never cross a document's end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from astrolake.session import new_work_dir, ship_with_tasks

ship_with_tasks()

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def slices(batch: pa.RecordBatch, columns: list[int], size: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose text columns hold about ``size`` bytes each."""
    if not batch.num_rows:
        return
    lengths = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(False).astype(np.int64)
                  for c in columns)
    part = (np.cumsum(lengths) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_texts(df: DataFrame, schema: str, make: Callable[[], Callable], texts: tuple[str, ...] = ("text",),
              size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``make()`` (called once in each task) to every slice of ``df``'s rows.

    The function it returns takes an Arrow batch and gives the new columns in the order of
    ``schema``, as lists or arrays.
    """
    out = _parse_datatype_string(schema)
    assert isinstance(out, StructType)
    arrow = to_arrow_schema(out)
    at = [df.columns.index(c) for c in texts]

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch, at, size):
                columns = work(part)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type, from_pandas=False)
                     for c, f in zip(columns, arrow)], schema=arrow)
        # Workers live on for later tasks; what this one took goes back to the system.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, out)


def byte_table(separators: str) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its ASCII-lowered value, and whether it separates words.

    ``separators`` is ``"space"`` (words hold everything but ASCII white space) or
    ``"symbols"`` (words hold digits, letters and every non-ASCII character).
    """
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint8)
    if separators == "space":
        return lower, (lower == 32) | ((lower >= 9) & (lower <= 13))
    word = ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    return lower, ~word


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of a text column: hashes in reading order, and each document's range.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of document ``i``; a null text has none.
    Word ``k`` is ``data[starts[k]:ends[k]]``, lowered.
    """

    def __init__(self, hashes, bounds, data, starts, ends):
        self.hashes, self.bounds, self.data, self.starts, self.ends = hashes, bounds, data, starts, ends
        self.sums = np.zeros(1, np.uint64)


class WordHasher:
    """Hashes words of texts alike on every machine: a polynomial over their lowered bytes.

    Prefix sums of ``code(byte) * P**position`` give any span's polynomial as a difference
    times the inverse power of its start, so no loop over words is needed.
    """

    def __init__(self, separators: str = "space"):
        self._lower, self._gap = byte_table(separators)
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
        self._codes = codes[self._lower]
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            n = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
            base = 0xD1342543DE82EF95
            back = pow(base, -1, 1 << 64)
            for name, value in (("_powers", base), ("_inverse", back)):
                steps = np.full(n, value, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        if last == first:
            none = np.empty(0, np.int64)
            return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint8), none, none)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
        offsets = offsets - first
        if texts.null_count:
            # A null may cover bytes of the buffer; they belong to no document.
            data = data.copy()
            for i in np.flatnonzero(pc.is_null(texts).to_numpy(False)):
                data[offsets[i]:offsets[i + 1]] = 32
        n = len(data)
        self._grow(n)
        gap = self._gap[data]
        inside = ~gap
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], gap[:-1]))))
        ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((gap[1:], [True])))) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._codes[data] * self._powers[:n], out=sums[1:])
        words = Words(None, np.searchsorted(starts, offsets), self._lower[data], starts, ends)
        words.sums = sums
        words.hashes = self.openings(words)
        return words

    def openings(self, words: Words, size: int | None = None) -> np.ndarray:
        """One hash per word: of its first ``size`` bytes, or of all."""
        starts, ends = words.starts, words.ends
        if size:
            ends = np.minimum(ends, starts + size)
        return mixed((words.sums[ends] - words.sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def of(self, *words: str) -> np.ndarray:
        """The hashes of single words."""
        return np.array([self.words(pa.array([w])).hashes[0] for w in words], np.uint64)


def spaced(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For every place, one hash of the words at ``place + offset`` for each offset."""
    n = max(0, len(hashes) - offsets[-1])
    out = np.zeros(n, np.uint64)
    factor = 1
    for o in offsets:
        factor = factor * 0xC2B2AE3D27D4EB4F + 2 & (1 << 64) - 1 | 1
        out += hashes[o:o + n] * np.uint64(factor)
    return mixed(out)


def read(spark, root: str, table: str, *columns: str) -> DataFrame:
    """Columns of one table of a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(*columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that nothing recomputes it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_columns(df: DataFrame, keep: tuple[str, ...]) -> tuple[DataFrame, str]:
    """``doc_id``, ``text`` and the columns to pass through, and their schema as text."""
    chosen = df.select("doc_id", "text", *(F.col(c) for c in keep if c not in ("doc_id", "text")))
    return chosen, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields)


def remembered(shared: dict, make: Callable[[str], object]) -> object:
    """``make(shared["definition"])``, made once in each Python worker.

    ``shared`` is the value of a broadcast variable. A worker keeps that value from task to
    task, and with it what the object has learned, such as the ids of words it has met.
    """
    if "object" not in shared:
        shared["object"] = make(shared["definition"])
    return shared["object"]
