"""Per-row enrichment by a Python function, with errors kept as data.

The function receives each row as a dict and returns a dict of new fields. It runs on
executors over Arrow batches; a row whose call raises keeps its fields, gets NULLs for
the new ones and, with ``keep_errors``, the error text in ``enrichment_error``. The
output schema is declared, so extra fields the function returns are dropped, missing ones
are NULL and a value of another type counts as an error of its row.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from astrolake.session import ship_with_tasks

ship_with_tasks()


def enrich_rows(df: DataFrame, fn: Callable[[dict], dict], fields: StructType,
                keep_errors: bool = False) -> DataFrame:
    """``df`` plus the declared ``fields`` computed by ``fn`` for every row."""
    extra = list(fields.fields)
    if keep_errors:
        extra.append(StructField("enrichment_error", StringType()))
    schema = StructType(list(df.schema.fields) + extra)
    types = {f.name: _arrow_type(f.dataType) for f in fields.fields}
    names = list(types)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            added = {n: [] for n in names}
            errors = []
            for row in rows:
                try:
                    got = fn(dict(row)) or {}
                    for n in names:
                        pa.scalar(got.get(n), types[n])  # a value of another type is an error of its row
                    err = None
                except Exception as exc:
                    got, err = {}, f"{type(exc).__name__}: {exc}"
                for n in names:
                    added[n].append(got.get(n))
                errors.append(err)
            arrays = [batch.column(i) for i in range(batch.num_columns)]
            out_names = list(batch.schema.names)
            for f in fields.fields:
                arrays.append(pa.array(added[f.name], type=types[f.name]))
                out_names.append(f.name)
            if keep_errors:
                arrays.append(pa.array(errors, pa.string()))
                out_names.append("enrichment_error")
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return df.mapInArrow(run, schema)


def _arrow_type(spark_type):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)
