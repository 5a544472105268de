"""Asteroid-level summaries of gold close approaches and the asteroid catalog.

One asteroid can hold a large share of all rows, so every per-asteroid result is an
aggregate with a map-side partial step (never a window over the asteroid, which would
pull all of its rows into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolake.functions.dates import month_start, parse_date
from astrolake.functions.threat import threat_band

# Relative standard error of the HyperLogLog sketches: 2^14 registers give about 0.8%.
HLL_LG_K = 14


def threat_levels(gold_rows: DataFrame) -> DataFrame:
    """Approaches, distinct asteroids and top score per threat band."""
    return (gold_rows.select(threat_band("threat_score").alias("band"), "asteroid_id",
                             "threat_score")
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("approaches"),
                 F.countDistinct("asteroid_id").alias("asteroids"),
                 F.max("threat_score").alias("max_score")))


def threat_level_trend(gold_rows: DataFrame) -> DataFrame:
    """Approaches per month of approach date and threat band (unparsed dates: NULL month)."""
    return (gold_rows.select(month_start(parse_date("close_approach_date")).alias("month"),
                             threat_band("threat_score").alias("band"))
            .groupBy("month", "band")
            .agg(F.count(F.lit(1)).alias("approaches")))


def approach_history(gold_rows: DataFrame) -> DataFrame:
    """Per asteroid: distinct approaches, first and last approach date, closest positive
    distance, top threat and whether it was ever flagged hazardous.

    An approach listed on several feed dates counts once: distinct
    (asteroid, date, distance, velocity) tuples are formed first (shuffled on the whole
    tuple, so a busy asteroid is spread), then folded per asteroid with partial aggregates.
    """
    per_approach = (gold_rows
                    .groupBy("asteroid_id", "close_approach_date", "miss_distance_km",
                             "velocity_kph")
                    .agg(F.max("threat_score").alias("top"),
                         F.max(F.col("hazardous").cast("int")).alias("hz")))
    return (per_approach.groupBy("asteroid_id")
            .agg(F.count(F.lit(1)).alias("approaches"),
                 F.min("close_approach_date").alias("first_approach"),
                 F.max("close_approach_date").alias("last_approach"),
                 F.min(F.when(F.col("miss_distance_km") > 0, F.col("miss_distance_km")))
                 .alias("min_miss_km"),
                 F.max("top").alias("max_threat"),
                 F.coalesce(F.max("hz") == 1, F.lit(False)).alias("ever_hazardous")))


def closest_approaches_monthly(gold_rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closest distinct approaches of each month of approach date.

    Ranked by distance, then asteroid id, then date. ``row_number() <= k`` over a window
    plans as a partial group limit before the shuffle, so each month sends at most ``k``
    rows per map task.
    """
    cand = (gold_rows
            .where((F.col("miss_distance_km") > 0)
                   & parse_date("close_approach_date").isNotNull())
            .groupBy("asteroid_id", "close_approach_date", "miss_distance_km")
            .agg(F.min("asteroid_name").alias("asteroid_name"))
            .withColumn("month", month_start(parse_date("close_approach_date"))))
    w = Window.partitionBy("month").orderBy("miss_distance_km", "asteroid_id",
                                             "close_approach_date")
    return (cand.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("month", "rank", "asteroid_id", "asteroid_name", "close_approach_date",
                    "miss_distance_km"))


def approx_distinct_monthly(gold_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct asteroids per month of approach date, from mergeable HLL
    sketches. Small months stay in the sketch's exact list mode."""
    return (gold_rows
            .select(month_start(parse_date("close_approach_date")).alias("month"),
                    "asteroid_id")
            .where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("asteroid_id", lg_k)).alias("asteroids")))


def approx_miss_quantiles(gold_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact row count and approximate 50th, 90th and 99th percentile of
    positive miss distances (rank error at most ``1/accuracy`` of the count)."""
    q = F.percentile_approx("miss_distance_km", [0.5, 0.9, 0.99], accuracy)
    return (gold_rows
            .select(month_start(parse_date("close_approach_date")).alias("month"),
                    "miss_distance_km")
            .where(F.col("month").isNotNull() & (F.col("miss_distance_km") > 0))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def preview(silver_rows: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` approaches by asteroid id then approach date, for a quick look."""
    ordered = silver_rows.orderBy(*[F.col(c).asc_nulls_first() for c in silver_rows.columns
                                    if c in ("asteroid_id", "close_approach_date")],
                                  *[F.col(c).asc_nulls_first() for c in silver_rows.columns
                                    if c not in ("asteroid_id", "close_approach_date")])
    return ordered.limit(n).select("asteroid_id", "close_approach_date")


# ---------------------------------------------------------------------------------------
# Asteroid catalog: one current record per asteroid.

CATALOG_ATTRIBUTES = [
    ("asteroid_name", "$.name", "string"),
    ("absolute_magnitude_h", "$.absolute_magnitude_h", "double"),
    ("diameter_min_km", "$.estimated_diameter.kilometers.estimated_diameter_min", "double"),
    ("diameter_max_km", "$.estimated_diameter.kilometers.estimated_diameter_max", "double"),
    ("hazardous", "$.is_potentially_hazardous_asteroid", "boolean"),
    ("is_sentry_object", "$.is_sentry_object", "boolean"),
    ("sentry_data", "$.sentry_data", "string"),
]
CATALOG_COLUMNS = (["asteroid_id"] + [a for a, _, _ in CATALOG_ATTRIBUTES]
                   + ["first_seen", "last_seen", "records"])


def catalog_state(bronze: DataFrame) -> DataFrame:
    """Mergeable per-asteroid state of bronze records: the current record's ordering key
    (feed date, first landing, line text), first and last feed date and record count."""
    return (bronze.groupBy("asteroid_id")
            .agg(F.max(F.struct(F.col("feed_date").alias("feed_date"),
                                F.col("first_landed_at").alias("landed_at"),
                                F.col("line").alias("line"))).alias("current"),
                 F.min("feed_date").alias("first_seen"),
                 F.max("feed_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("records")))


def merge_catalog_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by asteroid id: the newer current record wins, seen-dates widen and record
    counts add. The merge is associative and commutative, so days can be applied in any
    order."""
    return (stored.unionByName(incoming)
            .groupBy("asteroid_id")
            .agg(F.max("current").alias("current"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.sum("records").alias("records")))


def catalog_view(state: DataFrame) -> DataFrame:
    """The catalog as served: attributes of each asteroid's current record, as landed."""
    v = F.try_parse_json(F.col("current.line"))
    return state.select(
        "asteroid_id",
        *[F.try_variant_get(v, path, kind).alias(name) for name, path, kind in CATALOG_ATTRIBUTES],
        "first_seen", "last_seen", F.col("records").cast("bigint").alias("records"))
