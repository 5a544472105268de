"""Fields of JSON records over time: where each occurs, with which types, and when.

Feeds change without notice, also deep inside a record. A field that appears, vanishes or changes
its type shows in its first and last date.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.session import ship_with_tasks

ship_with_tasks()

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
COUNTED_SCHEMA = "feed string, path string, type string, records long, first_date date, last_date date"


def typed_paths(record: object) -> set[tuple[str, str]]:
    """Path and type of everything inside a parsed record: keys joined by dots, with ``[]`` after a
    key for the elements of its array."""
    found, waiting = set(), [("", record)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if value is not record else key, v) for key, v in value.items()]
        else:
            inner = [(path + "[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        waiting += (x for x in inner if isinstance(x[1], (dict, list)))
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, strict=False)
    names = ["feed", "path", "type", "records", "first_date", "last_date"]
    for batch in batches:
        seen: dict[tuple, list] = {}
        for feed, day, text in zip(*(column.to_pylist() for column in batch.columns)):
            for path, kind in typed_paths(decoder.decode(text)):
                entry = seen.setdefault((feed, path, kind), [0, day, day])
                entry[0] += 1
                if day is not None:
                    entry[1] = day if entry[1] is None else min(entry[1], day)
                    entry[2] = day if entry[2] is None else max(entry[2], day)
        # Half of a surrogate pair can stand in JSON text, but not in a column.
        rows = [(feed, path.encode("utf-8", "replace").decode(), kind, *entry) for (feed, path, kind), entry in seen.items()]
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32()]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def field_history(records: DataFrame) -> DataFrame:
    """One row per feed, path and type in ``records`` (``feed``, ``date``, and ``record`` as the text of
    a JSON object): how many records have it, and its first and last date.

    Each batch of records is counted where it is read, so only counts are shuffled. The elements of
    an empty array give no row, a repeated key counts with its last value, and a record without a
    date counts but moves neither date.
    """
    return (records.select("feed", "date", "record").mapInArrow(_counted, COUNTED_SCHEMA)
            .groupBy("feed", "path", "type")
            .agg(F.sum("records").alias("records"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
