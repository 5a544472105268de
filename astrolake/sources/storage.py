"""Image downloads into object storage under fixed keys, and image listings.

Downloads run on executors next to the plan rows (``mapInArrow``). An image is written beside its
place and then moved there, so no reader ever sees half a file, and a repeated task replaces the file
instead of adding one. Stored files can be listed back with Spark's ``binaryFile`` source, in the
same shape as the landed ``image_files`` table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.session import ship_with_tasks

ship_with_tasks()

# A downloader maps a URL to the image bytes; it raises on failure.
Downloader = Callable[[str], bytes]

STORED_SCHEMA = ("source string, date string, id long, image_url string, content_type string, "
                 "object_key string, s3_path string, stored_at timestamp, error string")
PLANNED_COLUMNS = ["source", "date", "id", "image_url", "content_type", "object_key"]


def http_downloader(timeout: float = 30.0) -> Downloader:
    def get(url: str) -> bytes:
        import requests

        resp = requests.get(url, timeout=timeout)
        resp.raise_for_status()
        return resp.content
    return get


def _put(filesystem, target: str, data: bytes) -> None:
    """Store ``data`` as ``target``, all of it or nothing. Spark's readers skip the hidden file."""
    folder, name = target.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(partial) as out:
            out.write(data)
        filesystem.move(partial, target)
    except BaseException:
        if filesystem.get_file_info(partial).is_file:
            filesystem.delete_file(partial)
        raise


def _stored(planned: DataFrame, base_uri: str, get: Callable[[dict], bytes]) -> DataFrame:
    """Store what ``get`` gives for each row under its key; what it raises becomes the row's error."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(base_uri)
        for batch in batches:
            results = []
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                try:
                    _put(filesystem, f"{base.rstrip('/')}/{row['object_key']}", get(row))
                    results.append((f"{base_uri.rstrip('/')}/{row['object_key']}", dt.datetime.now(dt.timezone.utc), None))
                except Exception as exc:
                    results.append((None, None, str(exc) or type(exc).__name__))
            paths, stamps, errors = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.names.index(c)) for c in PLANNED_COLUMNS), pa.array(paths, pa.string()),
                 pa.array(stamps, pa.timestamp("us", tz="UTC")), pa.array(errors, pa.string())],
                names=[*PLANNED_COLUMNS, "s3_path", "stored_at", "error"])

    return planned.mapInArrow(run, STORED_SCHEMA)


def download_images(planned: DataFrame, base_uri: str, download: Downloader | None = None,
                    parallelism: int | None = None) -> DataFrame:
    """Download each planned image (``source, date, id, image_url, content_type,
    object_key``) to ``base_uri/object_key``; failures are rows with ``error``."""
    fetch = download or http_downloader()
    df = planned.select(*PLANNED_COLUMNS)
    return _stored(df.repartition(parallelism) if parallelism else df, base_uri, lambda row: fetch(row["image_url"]))


def store_answers(planned: DataFrame, answers: DataFrame, base_uri: str) -> DataFrame:
    """:func:`download_images` with recorded ``answers`` (``url``, ``http_status``, ``content``) in place
    of the network. A URL without an answer or with another status than 200 fails."""
    def content(row: dict) -> bytes:
        if row["http_status"] != 200:
            raise OSError("no answer" if row["http_status"] is None else f"status {row['http_status']}")
        return row["content"] or b""

    answered = planned.select(*PLANNED_COLUMNS).join(answers.select(F.col("url").alias("image_url"), "http_status", "content"),
                                                     "image_url", "left")
    return _stored(answered, base_uri, content)


def manifests(stored: DataFrame) -> DataFrame:
    """Manifest rows of the images that were stored (failed downloads have none)."""
    return stored.where(F.col("error").isNull()).drop("error")


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Stored files under ``path`` as ``(path, modification_time, length, content)``.

    Local paths come back from the file listing as ``file:/...``; they are written as
    ``file:///...``, the form manifests record, so the two join exactly.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(path)
            .select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"),
                    F.col("modificationTime").alias("modification_time"), "length", "content"))
