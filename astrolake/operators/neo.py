"""Near-Earth-object feed: landed lines -> bronze records -> silver approaches -> gold.

A landed line is one asteroid object of the feed under one feed date, as JSON text. Bronze
keeps one record per distinct (feed date, line text); silver has one row per close
approach; gold adds the threat score. Parsing goes through Spark's VARIANT type, so every
field is read with its own type check and a surprise in one field never blanks a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.functions.json import is_object_text, json_scalar_text, object_reason, parse_once
from astrolake.functions.threat import threat_rejection, threat_score

UNKNOWN = "Unknown"

SILVER_COLUMNS = [
    "date", "asteroid_id", "asteroid_name", "absolute_magnitude_h", "diameter_min_km",
    "diameter_max_km", "hazardous", "close_approach_date", "velocity_kph",
    "miss_distance_km", "orbiting_body", "is_sentry_object", "sentry_data",
]
GOLD_COLUMNS = SILVER_COLUMNS + ["threat_score"]

# Top-level fields of a NEO object as the feed documents them.
DECLARED_FIELDS = [
    "links", "id", "neo_reference_id", "name", "absolute_magnitude_h", "estimated_diameter",
    "is_potentially_hazardous_asteroid", "close_approach_data", "is_sentry_object",
    "sentry_data",
]


def in_date_range(date_text: Column, start: str | None, end: str | None) -> Column:
    """Inclusive range on ``yyyy-MM-dd`` text; an open end does not filter.

    Text comparison keeps the predicate pushable into the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date_text >= F.lit(str(start)))
    if end is not None:
        cond = cond & (date_text <= F.lit(str(end)))
    return cond


def quarantine(lines: DataFrame) -> DataFrame:
    """Landed lines that cannot enter bronze, repeats kept, with ``reason``
    (``empty``, ``malformed`` or ``no_id``)."""
    parsed = parse_once(lines.select("feed_date", "line", "landed_at"), "line", "_v")
    return (parsed.select("feed_date", "line", "landed_at", object_reason("line", parsed=F.col("_v")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def bronze_records(lines: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """One record per distinct (feed_date, line) among valid lines.

    Copies collapse first (a partial aggregate before the shuffle removes most of them),
    so each distinct text is parsed once. ``copies`` counts the landed rows and
    ``first_landed_at`` is the earliest landing. With ``keep_parsed`` the parsed object
    stays in column ``_v`` for the next step.
    """
    distinct = (lines.groupBy("feed_date", "line")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("landed_at").alias("first_landed_at")))
    parsed = parse_once(distinct, "line", "_v")
    v = F.col("_v")
    ident = F.try_variant_get(v, "$.id", "variant")
    valid = (parsed
             .where(is_object_text(F.col("line"), v)
                    & (F.schema_of_variant(ident) == "STRING"))
             .withColumn("asteroid_id", F.try_variant_get(v, "$.id", "string"))
             .where(F.col("asteroid_id") != ""))
    return valid.select(parse_date("feed_date").alias("feed_date"), "asteroid_id", "line",
                        "copies", "first_landed_at", *(["_v"] if keep_parsed else []))


def parse_objects(bronze: DataFrame) -> DataFrame:
    """Object-level fields of bronze records, typed, without defaults, plus the raw
    ``approaches`` array (one VARIANT per close approach)."""
    parsed = bronze if "_v" in bronze.columns else parse_once(bronze, "line", "_v")
    v = F.col("_v")

    def get(path: str, kind: str) -> Column:
        return F.try_variant_get(v, path, kind)

    km = "$.estimated_diameter.kilometers"
    return parsed.select(
        "feed_date", "asteroid_id", "line", "copies", "first_landed_at",
        get("$.name", "string").alias("asteroid_name"),
        get("$.absolute_magnitude_h", "double").alias("absolute_magnitude_h"),
        get(f"{km}.estimated_diameter_min", "double").alias("diameter_min_km"),
        get(f"{km}.estimated_diameter_max", "double").alias("diameter_max_km"),
        get("$.is_potentially_hazardous_asteroid", "boolean").alias("hazardous"),
        get("$.is_sentry_object", "boolean").alias("is_sentry_object"),
        get("$.sentry_data", "string").alias("sentry_data"),
        get("$.close_approach_data", "array<variant>").alias("approaches"),
    )


def approaches(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each object's approach array (empty or missing: none),
    with the velocity and distance text as landed (``kph_text``, ``miss_text``) and the
    object's columns named in ``keep``."""
    a = F.col("_a")
    return (objects
            .select("*", F.explode("approaches").alias("_a"))
            .select(
                F.col("feed_date").alias("date"), "asteroid_id", "asteroid_name",
                "absolute_magnitude_h", "diameter_min_km", "diameter_max_km", "hazardous",
                F.try_variant_get(a, "$.close_approach_date", "string").alias("close_approach_date"),
                json_scalar_text(a, "$.relative_velocity.kilometers_per_hour").alias("kph_text"),
                json_scalar_text(a, "$.miss_distance.kilometers").alias("miss_text"),
                F.try_variant_get(a, "$.orbiting_body", "string").alias("orbiting_body"),
                "is_sentry_object", "sentry_data", *keep))


NUMBER_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn]a[Nn])\s*$"


def _number(text: Column) -> Column:
    """Number text to DOUBLE; text that is not a decimal number or NaN becomes NULL. A cast
    alone would also read type suffixes and hexadecimal floats."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def _zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def silver(approach_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, defaulted silver rows: NULL names, ids, bodies and sentry data become
    ``Unknown``; NULL or NaN velocity and distance become 0.0. Columns named in ``keep`` follow."""
    unknown = F.lit(UNKNOWN)
    return approach_rows.select(
        "date",
        F.coalesce("asteroid_id", unknown).alias("asteroid_id"),
        F.coalesce("asteroid_name", unknown).alias("asteroid_name"),
        "absolute_magnitude_h", "diameter_min_km", "diameter_max_km", "hazardous",
        "close_approach_date",
        _zero_if_missing(_number(F.col("kph_text"))).alias("velocity_kph"),
        _zero_if_missing(_number(F.col("miss_text"))).alias("miss_distance_km"),
        F.coalesce("orbiting_body", unknown).alias("orbiting_body"),
        "is_sentry_object",
        F.coalesce("sentry_data", unknown).alias("sentry_data"),
        *keep,
    )


def silver_from_lines(lines: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Landed lines of the feed dates in ``[start, end]`` to silver approaches."""
    picked = lines.where(in_date_range(F.col("feed_date"), start, end))
    return silver(approaches(parse_objects(bronze_records(picked, keep_parsed=True))))


def gold(silver_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows plus ``threat_score`` (NULL, row kept, when the inputs are unusable) and the
    columns named in ``keep``."""
    inputs = ("diameter_min_km", "diameter_max_km", "velocity_kph", "miss_distance_km",
              "hazardous")
    return silver_rows.select(*SILVER_COLUMNS, threat_score(*inputs).alias("threat_score"), *keep)


def score_rejections(gold_rows: DataFrame) -> DataFrame:
    """Gold rows left without a score, repeats kept, with the first reason that applies."""
    inputs = ("diameter_min_km", "diameter_max_km", "velocity_kph", "miss_distance_km",
              "hazardous")
    return (gold_rows.where(F.col("threat_score").isNull())
            .select("date", "asteroid_id", "close_approach_date",
                    threat_rejection(*inputs).alias("reason")))


def value_quarantine(approach_rows: DataFrame) -> DataFrame:
    """Approaches whose velocity or distance text is not a usable positive number.

    One row per approach and failing field; ``raw_value`` is the landed text.
    """
    def bad(text: Column, zero_is_bad: bool) -> Column:
        num = _number(text)
        cond = (text.isNull() | num.isNull() | F.isnan(num)
                | (F.abs(num) == F.lit(float("inf"))) | (num < 0))
        return cond | (num == 0) if zero_is_bad else cond

    fields = F.array(
        F.struct(F.lit("velocity_kph").alias("field"), F.col("kph_text").alias("raw_value"),
                 bad(F.col("kph_text"), False).alias("bad")),
        F.struct(F.lit("miss_distance_km").alias("field"), F.col("miss_text").alias("raw_value"),
                 bad(F.col("miss_text"), True).alias("bad")),
    )
    return (approach_rows
            .select("date", F.coalesce("asteroid_id", F.lit(UNKNOWN)).alias("asteroid_id"),
                    "close_approach_date", F.inline(fields))
            .where("bad")
            .drop("bad"))


def json_lines(silver_rows: DataFrame) -> DataFrame:
    """Each silver row as one JSON object with all 13 fields, NULLs written as null."""
    return silver_rows.select(
        F.to_json(F.struct(*[F.col(c) for c in SILVER_COLUMNS]),
                  {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("line"))


def schema_drift(records: DataFrame, declared_fields: list[str] | None = None,
                 date_col: str = "feed_date", text_col: str = "line") -> DataFrame:
    """Per date, top-level keys of JSON records that differ from the declared fields
    (by default the NEO object's :data:`DECLARED_FIELDS`), reported, never applied.

    ``added`` rows count records holding an undeclared key; ``missing`` rows count records
    lacking a declared one. Keys compare exactly.
    """
    declared = F.array(*[F.lit(f) for f in (declared_fields or DECLARED_FIELDS)])
    keys = F.array_distinct(F.json_object_keys(text_col))
    added = F.array_except(keys, declared)
    missing = F.array_except(declared, keys)
    per_record = records.select(
        F.col(date_col).alias(date_col),
        F.concat(
            F.transform(added, lambda k: F.struct(k.alias("field"), F.lit("added").alias("change"))),
            F.transform(missing, lambda k: F.struct(k.alias("field"), F.lit("missing").alias("change"))),
        ).alias("_changes"))
    return (per_record.select(date_col, F.inline("_changes"))
            .groupBy(date_col, "field", "change")
            .agg(F.count(F.lit(1)).alias("n")))
