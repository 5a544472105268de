"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A shard holds the ids of consecutive documents as one array of 16-bit (or 32-bit) integers.
Where each document ends is a rising sequence, kept in Elias-Fano form: the low bits of every
end packed side by side, the high bits as a bitmap with one set bit per document. That is about
``2 + log2(ids / documents)`` bits a document instead of 64. A select directory holds the place
of every 256th set bit, so an end is found without unpacking those before it.

Shards are rows of a Parquet table, written by Spark's committer: a lost executor's files never
show up, and any storage that Spark writes will do.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from astrolake.llm.texts import remembered, slices

END_ID = 2
#: Ids after which a shard is closed, at a document's end.
SHARD_IDS = 1 << 20
SELECT_STEP = 256
#: Distinct text pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000

SHARD_SCHEMA = ("part int, start long, doc_ids array<long>, n_ids long, width int, ids binary, "
                "low_bits int, low binary, high binary, directory binary")


def _pack(values: np.ndarray, bits: int) -> bytes:
    planes = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space, with random access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, directory: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = low, high
        self.directory = np.frombuffer(directory, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        n = len(values)
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(1, n)).bit_length() - 1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        bitmap = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bitmap[ones] = 1
        return cls(n, bits, _pack(values, bits) if bits else b"",
                   np.packbits(bitmap, bitorder="little").tobytes(), ones[::SELECT_STEP].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The ``i``-th value, from the nearest directory entry on."""
        at = int(self.directory[i // SELECT_STEP])
        left = i % SELECT_STEP
        byte, skip = divmod(at, 8)
        word = self.high[byte] >> skip << skip
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8 + 1], "little")
        return high << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        out = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            planes = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.n * self.low_bits]
            out += planes.reshape(self.n, -1) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return out.astype(np.int64)


#: A space between two characters that are no white space begins a new piece for byte-level
#: pre-tokenizers, so pieces can be encoded one by one.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Letters and then ASCII marks other than an apostrophe: also two pieces.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")


class PieceEncoder:
    """Encodes whole texts with the tokenizers library, each distinct piece once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes | None] = {}
        self.first: dict[str, bytes] = {}
        opens = np.zeros(max(self.library.get_vocab().values()) + 1, bool)
        opens[[i for t, i in self.library.get_vocab().items() if t[:1] == "Ġ"]] = True
        self.opens = opens

    def pack(self, ids) -> bytes:
        return np.asarray(ids, f"<u{self.width}").tobytes()

    def _plain(self, text: str) -> bytes:
        return self.pack(self.library.encode(text, add_special_tokens=False).ids)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that follow a space. New words are encoded together: only a word's
        first token begins with a space. A piece that white space surrounds gets no ids."""
        split = {p: m.groups() for p in pieces if (m := WORD_AND_MARKS.fullmatch(p)) and "<|" not in p}
        words = {split[p][0] if p in split else p for p in pieces}.difference(self.known)
        joined = [w for w in words if w.isprintable() and w and "<|" not in w and not w[0].isspace() and not w[-1].isspace()]
        for w in words.difference(joined):
            self.known[w] = None if not w or w[0].isspace() or w[-1].isspace() else self._plain(" " + w)
        for at in range(0, len(joined), 20_000):
            part = joined[at:at + 20_000]
            ids = np.array(self.library.encode(" " + " ".join(part), add_special_tokens=False).ids, np.int64)
            cuts = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
            if len(cuts) != len(part) + 1:
                self.known.update((w, self._plain(" " + w)) for w in part)
                continue
            data, size = self.pack(ids), self.width
            self.known.update(zip(part, (data[a * size:b * size] for a, b in zip(cuts, cuts[1:]))))
        for p, (word, marks) in split.items():
            self.known[p] = self.known[word] + self._first(marks)

    def _first(self, piece: str) -> bytes:
        """The ids of a piece that no space precedes."""
        known = self.first.get(piece)
        if known is None:
            if len(self.first) > REMEMBERED_PIECES // 10:
                self.first.clear()
            known = self.first[piece] = self._plain(piece)
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian integers of ``width`` bytes."""
        split = [(t or "").split(" ") for t in texts]
        met = set().union(*(pieces[1:] for pieces in split))
        new = met.difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
                new = met
            self._learn(new)
        return [self._text(t or "", pieces) for t, pieces in zip(texts, split)]

    def _text(self, text: str, pieces: list[str]) -> bytes:
        known, first = self.known, pieces[0]
        if len(pieces) == 1:
            return self._plain(text)
        if first and not first[-1].isspace():
            try:
                return self._first(first) + b"".join([known[p] for p in pieces[1:]])
            except TypeError:
                pass
        # Somewhere white space meets white space: only the other spaces begin a piece.
        first, *pieces = CUT.split(text)
        return b"".join([self._plain(first), *(known.get(p) or self._plain(" " + p) for p in pieces)])


def write_shards(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending
    ``doc_id`` order as shards under ``path`` (a folder that does not exist yet).

    A null or empty text holds only the end id; repeated rows are written each by itself, next
    to each other; a null ``doc_id`` sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    schema = to_arrow_schema(_parse_datatype_string(SHARD_SCHEMA))

    def run(batches):
        encoder = remembered(shared.value, PieceEncoder)
        part, start = TaskContext.get().partitionId(), 0
        end, width = encoder.pack([end_id]), encoder.width
        names, parts, size = [], [], 0

        def shard():
            ends = EliasFano.of(np.cumsum([len(p) // width for p in parts]))
            row = (part, start, names, size, width, b"".join(parts), ends.low_bits, ends.low, ends.high,
                   ends.directory.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for piece in slices(batch, [1]):
                for name, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    names.append(name)
                    parts.append(ids + end)
                    size += len(parts[-1]) // width
                    if size >= SHARD_IDS:
                        yield shard()
                        names, parts, start, size = [], [], start + size, 0
        if names:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents of shards: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id), ``ids_crc32`` of the ids as little-endian 32-bit integers
    and, if asked for, the ``ids`` themselves."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each task that wrote, so its running total is small whatever the corpus holds.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in totals)]).tolist()
    base = {r.part: b for r, b in zip(totals, before)}

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["directory"])
                cuts = [0, *ends.values().tolist()]
                values = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                data, first = memoryview(values).cast("B"), base[row["part"]] + row["start"]
                columns = [pa.array(row["doc_ids"], pa.int64()),
                           pa.array([first + a for a in cuts[:-1]], pa.int64()),
                           pa.array(np.diff(cuts), pa.int64()),
                           pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])], pa.int64())]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:5 if ids else 4]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids
    return shards.mapInArrow(run, schema)


def fetch_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` (with the end id) of chosen documents. Only their own boundaries are
    looked up. Documents written more than once come back as often; unknown ones give no row."""
    wanted = set(doc_ids)
    shards = (spark.read.schema(SHARD_SCHEMA).parquet(path)
              .where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<bigint>"))))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["directory"])
                values = np.frombuffer(row["ids"], f"<u{row['width']}")
                chosen = [i for i, name in enumerate(row["doc_ids"]) if name in wanted]
                ids = [values[ends.select(i - 1) if i else 0:ends.select(i)].astype(np.int32) for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][i] for i in chosen], pa.int64()),
                                                  pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return shards.mapInArrow(run, "doc_id long, ids array<int>")
