"""The daily run: all three feeds for a date range through bronze, silver, gold, serving
and the image pool, and the backfill that reruns a past range.

Every layer is replaced date by date, so a rerun of a range ends exactly as one clean run
(a date whose new output is empty is cleared). Each feed runs on its own: a failure is
logged and the other feeds still load. The serving tables get their table-wide ids when
read, so replacing some dates never leaves gaps.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.operators import apod, gold, images, mars, neo, serving
from astrolake.session import materialize, new_work_dir, path_exists
from astrolake.sources import archive, tables
from astrolake.sources.layers import read_layer, write_layer

log = logging.getLogger(__name__)

DAILY_COLUMNS = ["source", "id", "date", "title", "photo_id", "asteroid_id", "s3_path",
                 "average_color_r", "average_color_g", "average_color_b", "threat_score"]


class Lake:
    """Folder layout of the lake under ``root``: ``{layer}/{feed}``, the raw archive and
    the image pool."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, feed: str = "") -> str:
        return f"{self.root}/{layer}/{feed}".rstrip("/")


def _today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _text_range(c, start: str, end: str):
    return (c >= F.lit(start)) & (c <= F.lit(end))


def _log_counts(feed: str, bronze: DataFrame, silver: DataFrame) -> None:
    """Log how many rows a feed's run carried; both frames are stored, so counting is cheap."""
    log.info("feed %s rows: bronze %d, silver %d", feed, bronze.count(), silver.count())


def _range_manifest(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Manifest rows of the photos that the range's pages list, whatever date they were stored under."""
    pages = tables.mars_pages(spark, root).where(_text_range(F.col("earth_date"), start, end))
    listed = mars.listings(pages).select(F.col("p.id").alias("id")).distinct()
    return tables.mars_manifest(spark, root).join(listed, "id", "left_semi")


def _range_images(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Stored image files referenced by the range's manifests or picture entries.

    A daily run decodes only the images its dates can use, not the whole store; the
    semi-join's strategy is left to AQE, which broadcasts the references when they are
    small (a day) and shuffles them when large (a long backfill).
    """
    manifest_refs = (
        tables.apod_manifest(spark, root).where(_text_range(F.col("date"), start, end))
        .select(F.col("s3_path").alias("path"))
        .unionByName(_range_manifest(spark, root, start, end).select(F.col("s3_path").alias("path"))))
    entries = apod.bronze_entries(tables.apod_responses(spark, root).where(
        archive.in_range("start_date", "end_date", start, end)))
    url_refs = entries.where(_text_range(F.col("date"), start, end)).select(
        F.col("media_url").alias("path"))
    refs = manifest_refs.unionByName(url_refs).where(
        F.col("path").isNotNull() & (F.col("path") != "")).distinct()
    return tables.image_files(spark, root).join(refs, "path", "left_semi")


def load_neo(spark: SparkSession, root: str, lake: Lake, start: str, end: str) -> None:
    """NEO lines of feed dates in range -> bronze, quarantine, silver, gold, serving."""
    lines = (tables.neo_lines(spark, root).select("feed_date", "line", "landed_at")
             .where(_text_range(F.col("feed_date"), start, end)))
    write_layer(materialize(neo.quarantine(lines)), lake.path("quarantine", "neo"), "feed_date", start, end)
    bronze = materialize(neo.bronze_records(lines))
    write_layer(bronze, lake.path("bronze", "neo"), "feed_date", start, end)
    silver = materialize(neo.silver(neo.approaches(neo.parse_objects(bronze))))
    write_layer(silver, lake.path("silver", "neo"), "date", start, end)
    g = materialize(neo.gold(silver))
    write_layer(g, lake.path("gold", "neo"), "date", start, end)
    write_layer(g, lake.path("serving", "neo"), "date", start, end)
    _log_counts("neo", bronze, silver)


def load_apod(spark: SparkSession, root: str, lake: Lake, features: DataFrame, start: str,
              end: str) -> None:
    """Picture responses asking for dates in range -> raw archive, bronze entries, silver,
    gold and serving. Layers are keyed by the entry's date text (``entry_date``)."""
    responses = tables.apod_responses(spark, root).where(
        archive.in_range("start_date", "end_date", start, end))
    archive.write_archive(responses, lake.path("archive", "apod"))
    bronze = materialize(apod.bronze_entries(responses)
                         .where(_text_range(F.col("date"), start, end)))
    write_layer(bronze.withColumn("entry_date", F.col("date")), lake.path("bronze", "apod"),
                "entry_date", start, end)
    manifest = tables.apod_manifest(spark, root).where(_text_range(F.col("date"), start, end))
    silver = materialize(apod.silver(bronze, manifest, keep_entry_date=True))
    write_layer(silver, lake.path("silver", "apod"), "entry_date", start, end)
    rows = silver.withColumn("_ref", F.coalesce(F.nullif("s3_path", F.lit("")),
                                                F.nullif("image_url", F.lit(""))))
    g = images.attach_features(rows, features, "_ref").select(*gold.APOD_GOLD, "entry_date")
    g = materialize(g)
    write_layer(g, lake.path("gold", "apod"), "entry_date", start, end)
    write_layer(g, lake.path("serving", "apod"), "entry_date", start, end)
    _log_counts("apod", bronze, silver)


def load_mars(spark: SparkSession, root: str, lake: Lake, features: DataFrame, start: str,
              end: str) -> None:
    """Rover pages of earth dates in range -> bronze photos, silver, gold and serving."""
    pages = tables.mars_pages(spark, root).where(_text_range(F.col("earth_date"), start, end))
    bronze = materialize(mars.bronze_photos(pages))
    write_layer(bronze, lake.path("bronze", "mars"), "earth_date", start, end)
    silver = materialize(mars.silver(pages, _range_manifest(spark, root, start, end)))
    write_layer(silver, lake.path("silver", "mars"), "date", start, end)
    g = materialize(gold.gold_mars(silver, features))
    write_layer(g, lake.path("gold", "mars"), "date", start, end)
    write_layer(g, lake.path("serving", "mars"), "date", start, end)
    _log_counts("mars", bronze, silver)


def serving_table(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """A serving table as read: its rows with table-wide ids 1..n."""
    date_col = "entry_date" if feed == "apod" else "date"
    rows = read_layer(spark, lake.path("serving", feed), date_col)
    if feed == "apod":
        rows = rows.drop("entry_date")
    columns = {"apod": serving.APOD_SERVING, "mars": serving.MARS_SERVING,
               "neo": serving.NEO_SERVING}[feed]
    return serving.assign_ids(materialize(rows)).select(*columns)


_SERVING_COLUMNS = {"apod": serving.APOD_SERVING, "mars": serving.MARS_SERVING,
                    "neo": serving.NEO_SERVING}


def _served_or_none(spark: SparkSession, lake: Lake, feed: str) -> DataFrame | None:
    """The feed's serving table, or None when it holds no rows yet."""
    if not path_exists(spark, lake.path("serving", feed)):
        return None
    try:
        return serving_table(spark, lake, feed)
    except FileNotFoundError:
        return None


def _empty_serving(spark: SparkSession, feed: str) -> DataFrame:
    types = dict(serving.UNIFIED_COLUMNS)
    schema = ", ".join(f"{c} {types[c]}" for c in _SERVING_COLUMNS[feed])
    return spark.createDataFrame([], schema)


def daily_run(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
              lake_root: str | None = None) -> DataFrame:
    """Carry all three feeds for ``[start, end]`` (default: the current UTC day) through
    the layers of the lake at ``lake_root`` (default: a fresh work folder), rebuild the
    image pool and return the unified rows of the range."""
    start = start or _today()
    end = end or _today()
    lake = Lake(lake_root or new_work_dir(spark, "lake"))
    def load_images() -> None:
        features = materialize(images.image_features(_range_images(spark, root, start, end)))
        load_apod(spark, root, lake, features, start, end)
        load_mars(spark, root, lake, features, start, end)

    loads = {"neo": lambda: load_neo(spark, root, lake, start, end), "apod and mars": load_images}
    failed = {}
    with ThreadPoolExecutor(len(loads)) as pool:
        running = {feed: pool.submit(inheritable_thread_target(spark)(load)) for feed, load in loads.items()}
        for feed, run in running.items():
            if run.exception() is not None:
                log.error("feed %s failed for %s..%s", feed, start, end, exc_info=run.exception())
                failed[feed] = run.exception()
    served = {feed: _served_or_none(spark, lake, feed) for feed in ("apod", "mars", "neo")}
    if served["apod"] is not None and served["mars"] is not None:
        serving.write_pool(serving.image_pool(served["apod"], served["mars"]), lake.path("pool"))
    if failed:
        raise RuntimeError(f"feeds failed for {start}..{end}: {', '.join(failed)}; the others are loaded"
                           ) from next(iter(failed.values()))
    parts = [served[f] if served[f] is not None else _empty_serving(spark, f)
             for f in ("apod", "mars", "neo")]
    unified = serving.unified_view(*parts)
    return (unified.where(_text_range(F.col("date").cast("string"), start, end))
            .select(*DAILY_COLUMNS))


def landed_span(spark: SparkSession, root: str) -> tuple[str, str]:
    """The first and last date found in the landed feeds (two values, aggregated by Spark)."""
    dates = (tables.neo_lines(spark, root).select(F.col("feed_date").alias("d"))
             .unionByName(tables.mars_pages(spark, root).select(F.col("earth_date").alias("d")))
             .unionByName(apod.response_entries(tables.apod_responses(spark, root)).select(F.col("date").alias("d")))
             .where(F.try_to_date("d", "yyyy-MM-dd").isNotNull()))
    row = dates.agg(F.min("d"), F.max("d")).first()
    return row[0], row[1]


def daily_run_landed_span(spark: SparkSession, root: str) -> DataFrame:
    """The daily run over every date the landed feeds hold."""
    start, end = landed_span(spark, root)
    return daily_run(spark, root, start, end)


def backfill_range(spark: SparkSession, root: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Run the whole landed span, then rerun ``[start, end]`` (default: the span's last
    31 days); returns rows per (source, date) of the serving tables afterwards."""
    first, last = landed_span(spark, root)
    if end is None:
        end = last
    if start is None:
        start = (dt.date.fromisoformat(end) - dt.timedelta(days=30)).isoformat()
    lake = Lake(new_work_dir(spark, "lake"))
    daily_run(spark, root, first, last, lake.root)
    daily_run(spark, root, start, end, lake.root)
    counts = None
    for feed in ("apod", "mars", "neo"):
        date_col = "entry_date" if feed == "apod" else "date"
        try:
            rows = read_layer(spark, lake.path("serving", feed), date_col)
        except FileNotFoundError:
            continue
        c = rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("source"), "date", "rows")
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return spark.createDataFrame([], "source string, date date, rows bigint")
    return counts


LAYER_TABLES = {
    ("bronze", "neo"), ("bronze", "apod"), ("bronze", "mars"), ("silver", "neo"),
    ("silver", "apod"), ("silver", "mars"), ("gold", "neo"), ("gold", "apod"), ("gold", "mars"),
    ("serving", "neo"), ("serving", "apod"), ("serving", "mars"), ("quarantine", "neo"),
}


def register_layer_tables(spark: SparkSession, root: str, database: str = "astrolake"
                          ) -> DataFrame:
    """Build the lake over the landed span, then register every feed and layer as a
    catalog table with an inferred, merged schema and its date partitions."""
    from astrolake.sources.catalog import register_layers

    start, end = landed_span(spark, root)
    lake = Lake(new_work_dir(spark, "lake"))
    daily_run(spark, root, start, end, lake.root)
    layers = {f"{layer}_{feed}": lake.path(layer, feed) for layer, feed in sorted(LAYER_TABLES)
              if path_exists(spark, lake.path(layer, feed))}
    layers["image_pool"] = lake.path("pool")
    return register_layers(spark, layers, database)
