"""Serving tables, the unified view across feeds and the image pool.

Serving ids are distinct integers 1..n over a whole table, with no gaps. They are given
by content: rows are ranked inside (date, hash bucket) groups by all their columns and
offset by the counts of the groups before them. The same table contents always get the
same ids, a big date is spread over many tasks, and only the small table of group
counts (bounded by dates x buckets) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per date when numbering rows; bounds the work of one ranking task.
ID_BUCKETS = 64

APOD_SERVING = ["id", "date", "title", "copyright", "explanation", "media_type", "image_url",
                "s3_path", "average_color_r", "average_color_g", "average_color_b",
                "image_hash", "classification", "classification_confidence", "image_width",
                "image_height"]
MARS_SERVING = ["id", "date", "photo_id", "sol", "camera_id", "camera_full_name", "img_src",
                "rover_name", "rover_status", "s3_path", "average_color_r", "average_color_g",
                "average_color_b", "image_hash", "classification",
                "classification_confidence", "image_width", "image_height"]
NEO_SERVING = ["id", "date", "asteroid_id", "asteroid_name", "absolute_magnitude_h",
               "diameter_min_km", "diameter_max_km", "hazardous", "close_approach_date",
               "velocity_kph", "miss_distance_km", "orbiting_body", "is_sentry_object",
               "sentry_data", "threat_score"]

# Column order and types of the view that unions the three serving tables.
UNIFIED_COLUMNS = [
    ("source", "string"), ("id", "int"), ("date", "date"), ("title", "string"),
    ("copyright", "string"), ("explanation", "string"), ("media_type", "string"),
    ("image_url", "string"), ("photo_id", "int"), ("sol", "int"), ("camera_id", "int"),
    ("camera_full_name", "string"), ("img_src", "string"), ("rover_name", "string"),
    ("rover_status", "string"), ("s3_path", "string"), ("average_color_r", "int"),
    ("average_color_g", "int"), ("average_color_b", "int"), ("image_hash", "string"),
    ("classification", "string"), ("classification_confidence", "double"),
    ("image_width", "int"), ("image_height", "int"), ("asteroid_id", "string"),
    ("asteroid_name", "string"), ("absolute_magnitude_h", "double"),
    ("diameter_min_km", "double"), ("diameter_max_km", "double"), ("hazardous", "boolean"),
    ("close_approach_date", "string"), ("velocity_kph", "double"),
    ("miss_distance_km", "double"), ("orbiting_body", "string"),
    ("is_sentry_object", "boolean"), ("sentry_data", "string"), ("threat_score", "double"),
]

POOL_COLUMNS = [("source", "string"), ("id", "int"), ("date", "date"), ("s3_path", "string"),
                ("image_url", "string"), ("average_color_r", "int"),
                ("average_color_g", "int"), ("average_color_b", "int"),
                ("classification", "string"), ("image_width", "int"),
                ("image_height", "int")]


def assign_ids(df: DataFrame, date_col: str = "date", buckets: int = ID_BUCKETS) -> DataFrame:
    """Prepend ``id``: distinct integers 1..n over the whole frame, no gaps."""
    cols = [c for c in df.columns if c != "id"]
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    grouped = df.select(*cols).withColumn("_bucket", F.pmod(row_hash, F.lit(buckets)))
    rank = Window.partitionBy(date_col, "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in cols])
    ranked = grouped.withColumn("_rank", F.row_number().over(rank))
    # Counts come from the ranked rows, so both branches share one shuffle of the input.
    counts = ranked.groupBy(date_col, "_bucket").agg(F.max("_rank").alias("_n"))
    before = Window.orderBy(F.col(date_col).asc_nulls_first(), "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(date_col).alias("_odate"), F.col("_bucket").alias("_obucket"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ranked.join(F.broadcast(offsets),
                         F.col(date_col).eqNullSafe(F.col("_odate"))
                         & (F.col("_bucket") == F.col("_obucket")))
    return joined.select((F.col("_offset") + F.col("_rank")).cast("int").alias("id"),
                         *[F.col(c) for c in cols])


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    have = set(df.columns)
    return df.select(*[(F.col(c).cast(t) if c in have else F.lit(None).cast(t)).alias(c)
                       for c, t in columns])


def unified_view(apod: DataFrame, mars: DataFrame, neo: DataFrame) -> DataFrame:
    """All serving rows of the three feeds in one 37-column frame tagged by ``source``.
    Rover ``img_src`` stays in ``img_src``; ``image_url`` is the picture value only."""
    parts = [t.withColumn("source", F.lit(s)) for s, t in
             (("apod", apod), ("mars", mars), ("neo", neo))]
    return (_typed(parts[0], UNIFIED_COLUMNS)
            .unionByName(_typed(parts[1], UNIFIED_COLUMNS))
            .unionByName(_typed(parts[2], UNIFIED_COLUMNS)))


def image_pool(apod: DataFrame, mars: DataFrame) -> DataFrame:
    """Pictures and rover photos the mosaics draw tiles from (rover ``img_src`` becomes
    ``image_url`` here). Rows without colours are kept; mosaics filter them."""
    a = apod.withColumn("source", F.lit("apod"))
    m = mars.withColumn("source", F.lit("mars")).withColumn("image_url", F.col("img_src"))
    return _typed(a, POOL_COLUMNS).unionByName(_typed(m, POOL_COLUMNS))


def write_pool(pool: DataFrame, path: str) -> None:
    """Store the pool range-partitioned and sorted by colour, so colour lookups read few
    files and row groups (Parquet min/max statistics prune the rest). Rows of one colour, or
    of none, are split by a hash."""
    channels = ["average_color_r", "average_color_g", "average_color_b"]
    (pool.repartitionByRange(*channels, F.xxhash64("source", "id")).sortWithinPartitions(*channels)
     .write.mode("overwrite").parquet(path))
