"""Incremental runs of the three feeds with Structured Streaming.

Each feed reads its landed table as a file stream (``trigger(availableNow=True)`` drains
what has landed; any batch size works). ``foreachBatch`` then:

1. appends the batch's rows to the feed's landed store, one folder per batch id sorted by
   date, so a retried batch replaces its own folder instead of adding copies;
2. finds the dates the batch touches (a small set, bounded by the calendar);
3. recomputes bronze, silver and gold for exactly those dates from everything landed so
   far (the date filter is pushed into the store's Parquet scan, whose row-group
   statistics skip other dates), and replaces those dates in silver and gold.

A date is always rebuilt from all of its rows, so late rows, re-fetched copies and the
order of batches do not change the result: after the streams drain, gold equals the
batch job over the whole table. The stream checkpoint lets a stopped job resume where it
left off. No streaming state store is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.operators import alerts, apod, gold, images, mars, neo
from astrolake.schemas import LANDED, PHOTO
from astrolake.session import accept_repeated_keys, materialize, path_exists
from astrolake.sources.layers import read_layer, write_layer

STORE_MODE = {"partitionOverwriteMode": "dynamic"}


class FeedFolders:
    """Folders of one incremental feed under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _append_store(df: DataFrame, path: str, date_col: str, batch_id: int) -> None:
    """Write one batch to the landed store: its own folder, range-partitioned and sorted
    by date so readers of a few dates touch few row groups."""
    (df.repartitionByRange(date_col).sortWithinPartitions(date_col)
     .withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").options(**STORE_MODE).partitionBy("batch").parquet(path))


def _read_store(spark: SparkSession, path: str, schema: str, date_col: str,
                dates: list) -> DataFrame:
    """Stored rows of the given dates (the filter reaches the Parquet scan)."""
    return (spark.read.schema(schema + ", batch bigint").parquet(path)
            .where(F.col(date_col).isin(dates)))


def _touched(df: DataFrame, date_col: str) -> list:
    """The distinct date texts of a batch; at most one per calendar day."""
    return [r[0] for r in df.select(date_col).distinct().collect() if r[0] is not None]


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a
    glob that matches exactly that file (the source watches folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(LANDED[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(spark, path))


def _run(stream: DataFrame, process, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------------------
# Near-Earth objects

NEO_LINE_SCHEMA = "line string, landed_at timestamp, feed_date string"


def run_neo(spark: SparkSession, landed: str, root: str, max_files: int | None = None) -> None:
    """Drain newly landed NEO lines at ``landed`` into the layers under ``root``."""
    f = FeedFolders(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("feed_date", "line", "landed_at")
        (neo.quarantine(rows).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").options(**STORE_MODE).partitionBy("batch").parquet(f.quarantine))
        _append_store(rows, f.lines, "feed_date", batch_id)
        dates = _touched(rows, "feed_date")
        if not dates:
            return
        lines = _read_store(spark, f.lines, NEO_LINE_SCHEMA, "feed_date", dates)
        silver = materialize(neo.silver_from_lines(lines))
        write_layer(silver, f.silver, "date")
        write_layer(neo.gold(silver), f.gold, "date")

    _run(_stream(spark, landed, "neo_lines", max_files), process, f.checkpoint, "neo")


def neo_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold NEO layer written by :func:`run_neo`."""
    return read_layer(spark, FeedFolders(root).gold, "date").select(*neo.GOLD_COLUMNS)


def run_alerts(spark: SparkSession, landed: str, root: str, max_files: int | None = None) -> None:
    """Raise an alert for each high-threat approach that newly landed NEO lines report.

    A batch writes its alerts to its own folder and compares them only with those of earlier batches,
    so a retried batch writes the same alerts in the same place.
    """
    f = FeedFolders(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = alerts.alerts(batch.select("feed_date", "line", "landed_at"))
        if path_exists(spark, f.alerts):
            new = alerts.not_yet_raised(new, _raised(spark, f.alerts).where(F.col("batch") < batch_id))
        (new.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").options(**STORE_MODE).partitionBy("batch").parquet(f.alerts))

    _run(_stream(spark, landed, "neo_lines", max_files), process, f.alerts_checkpoint, "alerts")


def _raised(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(alerts.ALERT_SCHEMA + ", batch bigint").parquet(path)


def threat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised by :func:`run_alerts`. Where lines of one approach landed in another order than
    they were read, or at the same instant in two batches, the one that comes first counts."""
    path = FeedFolders(root).alerts
    if not path_exists(spark, path):
        return spark.createDataFrame([], alerts.ALERT_SCHEMA)
    return alerts.first_alerts(_raised(spark, path))


# ---------------------------------------------------------------------------------------
# Rover photos: pages and manifests arrive on two streams, merged into one.

def _mars_envelope(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    p = pages.select(F.lit("page").alias("kind"), "earth_date",
                     F.struct("response_id", "page", "landed_at", "photos").alias("page"),
                     F.lit(None).cast("struct<id:bigint,s3_path:string,content_type:string,"
                                      "image_url:string,stored_at:timestamp>").alias("manifest"))
    m = manifest.select(F.lit("manifest").alias("kind"), "earth_date",
                        F.lit(None).cast(f"struct<response_id:bigint,page:int,landed_at:timestamp,"
                                         f"photos:array<{PHOTO}>>").alias("page"),
                        F.struct("id", "s3_path", "content_type", "image_url",
                                 "stored_at").alias("manifest"))
    return p.unionByName(m)


MARS_GOLD_OUT = ["date", "photo_id", "sol", "camera_id", "camera_full_name", "img_src",
                 "rover_name", "rover_status", "s3_path", "average_color_r", "average_color_g",
                 "average_color_b", "image_width", "image_height"]


def run_mars(spark: SparkSession, pages_path: str, manifest_path: str, files: DataFrame,
             root: str, max_files: int | None = None) -> None:
    """Drain newly landed rover pages and manifest rows into the layers under ``root``.

    A date is rebuilt when it gains a page or a manifest row, and also when a manifest row
    arrives for a photo it lists (manifests join on the photo id alone).
    """
    f = FeedFolders(root)
    page_schema = f"response_id bigint, page int, landed_at timestamp, photos array<{PHOTO}>, earth_date string"
    manifest_schema = ("id bigint, s3_path string, content_type string, image_url string, "
                       "stored_at timestamp, earth_date string")

    def process(batch: DataFrame, batch_id: int) -> None:
        new_pages = batch.where(F.col("kind") == "page").select("earth_date", "page.*")
        new_meta = batch.where(F.col("kind") == "manifest").select("earth_date", "manifest.*")
        _append_store(new_pages, f.pages, "earth_date", batch_id)
        _append_store(new_meta, f.manifest, "earth_date", batch_id)
        pages = spark.read.schema(page_schema + ", batch bigint").parquet(f.pages)
        meta = spark.read.schema(manifest_schema + ", batch bigint").parquet(f.manifest)
        # Manifests join on the photo id alone, so a new manifest row also touches every
        # date whose pages list that photo.
        listed = (pages.select("earth_date", F.explode("photos.id").alias("id"))
                  .join(new_meta.select("id").distinct(), "id", "left_semi")
                  .select("earth_date"))
        dates = _touched(batch.select("earth_date").unionByName(listed), "earth_date")
        if not dates:
            return
        day_pages = pages.where(F.col("earth_date").isin(dates))
        silver = materialize(mars.silver(day_pages, meta))
        write_layer(silver, f.silver, "date")
        refs = silver.select(F.col("s3_path").alias("path")).where(
            F.col("path").isNotNull() & (F.col("path") != "")).distinct()
        feats = images.image_features(files.join(refs, "path", "left_semi"), with_hash=True)
        write_layer(gold.gold_mars(silver, feats), f.gold, "date")

    stream = _mars_envelope(_stream(spark, pages_path, "mars_pages", max_files),
                            _stream(spark, manifest_path, "mars_manifest", max_files))
    _run(stream, process, f.checkpoint, "mars")


def mars_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold rover layer written by :func:`run_mars`, in its incremental columns."""
    return read_layer(spark, FeedFolders(root).gold, "date").select(*MARS_GOLD_OUT)


# ---------------------------------------------------------------------------------------
# Pictures of the day: responses and manifests on two streams.

APOD_GOLD_OUT = ["date", "title", "copyright", "explanation", "media_type", "image_url",
                 "s3_path", "average_color_r", "average_color_g", "average_color_b",
                 "image_width", "image_height"]


def _apod_envelope(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    r = responses.select(F.lit("response").alias("kind"),
                         F.struct("request_id", "start_date", "end_date", "requested_at",
                                  "http_status", "body").alias("response"),
                         F.lit(None).cast("struct<date:string,filename:string,s3_path:string,"
                                          "media_type:string,image_url:string,"
                                          "stored_at:timestamp>").alias("manifest"))
    m = manifest.select(F.lit("manifest").alias("kind"),
                        F.lit(None).cast("struct<request_id:bigint,start_date:string,"
                                         "end_date:string,requested_at:timestamp,"
                                         "http_status:int,body:string>").alias("response"),
                        F.struct("date", "filename", "s3_path", "media_type", "image_url",
                                 "stored_at").alias("manifest"))
    return r.unionByName(m)


def run_apod(spark: SparkSession, responses_path: str, manifest_path: str, files: DataFrame,
             root: str, max_files: int | None = None) -> None:
    """Drain newly landed picture responses and manifest rows into the layers under
    ``root``. Entries are stored per entry date, so a later response for a date replaces
    its bronze entry when the date is rebuilt."""
    f = FeedFolders(root)
    entry_schema = "request_id bigint, requested_at timestamp, entry string, date string"
    manifest_schema = ("filename string, s3_path string, media_type string, image_url string, "
                       "stored_at timestamp, date string")

    def process(batch: DataFrame, batch_id: int) -> None:
        responses = batch.where(F.col("kind") == "response").select("response.*")
        new_meta = batch.where(F.col("kind") == "manifest").select("manifest.*")
        entries = apod.response_entries(responses).select("date", "request_id",
                                                          "requested_at", "entry")
        _append_store(entries, f.entries, "date", batch_id)
        _append_store(new_meta, f.manifest, "date", batch_id)
        dates = _touched(entries.select("date").unionByName(new_meta.select("date")), "date")
        if not dates:
            return
        bronze = apod.latest_entries(_read_store(spark, f.entries, entry_schema, "date", dates))
        meta = _read_store(spark, f.manifest, manifest_schema, "date", dates)
        # Silver and gold are partitioned by the entry's date text: entries whose date
        # does not parse share a NULL date but are still replaced one by one.
        silver = materialize(apod.silver(bronze, meta, keep_entry_date=True))
        write_layer(silver, f.silver, "entry_date")
        refs = silver.select(F.coalesce(F.nullif("s3_path", F.lit("")),
                                        F.nullif("image_url", F.lit(""))).alias("path")).distinct()
        feats = images.image_features(files.join(refs, "path", "left_semi"), with_hash=True)
        write_layer(_gold_with_day(silver, feats), f.gold, "entry_date")

    stream = _apod_envelope(_stream(spark, responses_path, "apod_responses", max_files),
                            _stream(spark, manifest_path, "apod_manifest", max_files))
    _run(stream, process, f.checkpoint, "apod")


def _gold_with_day(silver_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Gold pictures keeping the entry's date text as the partition key."""
    keyed = silver_rows.withColumn("_entry", F.col("entry_date"))
    enriched = images.attach_features(
        keyed.withColumn("_ref", F.coalesce(F.nullif("s3_path", F.lit("")),
                                            F.nullif("image_url", F.lit("")))), features, "_ref")
    return enriched.select(*gold.APOD_GOLD, F.col("_entry").alias("entry_date"))


def apod_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold picture layer written by :func:`run_apod`, in its incremental columns."""
    return read_layer(spark, FeedFolders(root).gold, "entry_date").select(*APOD_GOLD_OUT)
