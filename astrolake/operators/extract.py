"""Feed responses split into bronze records, one JSON text per record.

The feeds differ in form: pictures come as an array of dated entries, rover photos as one object per
day, asteroids as an object that maps each date to an array. A record keeps all its fields, known
or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.functions.json import json_object, json_text, parse_once


def readable(responses: DataFrame) -> DataFrame:
    """Successful responses with their body as ``_body`` (a VARIANT) where it has its feed's form:
    an array, an object with a ``photos`` array, or one with a map of ``near_earth_objects``."""
    parsed = parse_once(responses.where("http_status = 200"), "body", "_v")
    form = (F.when(F.col("feed") == "apod", F.try_variant_get("_v", "$", "array<variant>").isNotNull())
            .when(F.col("feed") == "mars", F.try_variant_get("_v", "$.photos", "array<variant>").isNotNull())
            .when(F.col("feed") == "neo", F.try_variant_get("_v", "$.near_earth_objects", "map<string,variant>").isNotNull()))
    return parsed.withColumn("_body", F.when(form, F.col("_v"))).drop("_v")


def feed_records(responses: DataFrame) -> DataFrame:
    """``feed``, ``date`` (text as given) and ``record`` of every record, with the ``start_date``,
    ``end_date`` and ``requested_at`` of its response.

    If a picture's date comes twice, the entry of the latest request stays, and of one response the
    last. A failed response, or one whose body isn't in its feed's form, gives no records.
    """
    request = ["start_date", "end_date", "requested_at"]
    columns = ["feed", "date", "record", *request]
    bodies = readable(responses).where("_body is not null").select("feed", *request, "body")
    # Parts are taken from the text, which keeps numbers as they are written.
    entries = (bodies.where("feed = 'apod'")
               .select("feed", *request, F.posexplode(F.from_json("body", "array<string>")).alias("at", "record"))
               .withColumn("date", json_text(json_object("record"), "$.date")).where("date <> ''").groupBy("feed", "date")
               .agg(F.max_by(F.struct("record", *request), F.struct("requested_at", "start_date", "at")).alias("last"))
               .select("feed", "date", "last.*"))
    days = bodies.where("feed = 'mars'").select("feed", F.col("start_date").alias("date"),
                                                F.get_json_object("body", "$").alias("record"), *request)
    by_date = F.from_json(F.get_json_object("body", "$.near_earth_objects"), "map<string,string>")
    objects = (bodies.where("feed = 'neo'").select("feed", *request, F.explode(by_date).alias("date", "listed"))
               .select("feed", "date", F.explode(F.from_json("listed", "array<string>")).alias("record"), *request)
               .where(json_object("record").isNotNull()))
    return entries.select(*columns).unionByName(days).unionByName(objects)


def problems(responses: DataFrame) -> DataFrame:
    """``feed``, ``start_date``, ``end_date`` and ``problem`` of requests that gave nothing to read."""
    keys = ["feed", "start_date", "end_date"]
    failed = (responses.where(~F.coalesce(F.col("http_status") == 200, F.lit(False)))
              .select(*keys, F.coalesce("error", F.lit("no answer")).alias("problem")))
    return failed.unionByName(readable(responses).where("_body is null").select(*keys, F.lit("unreadable body").alias("problem")))
