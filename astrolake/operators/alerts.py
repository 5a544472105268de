"""Alerts for close approaches in the high threat band, one for each approach.

An approach is an asteroid and the text of its date; an unknown date counts as a value. The feed
lists an approach again and again. The line that landed first with a high score raises the alert,
and later ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolake.functions.threat import threat_band
from astrolake.operators import neo

KEY = ["asteroid_id", "close_approach_date"]
COLUMNS = [*KEY, "alerted_at", "asteroid_name", "threat_score", "miss_distance_km"]
ALERT_SCHEMA = ("asteroid_id string, close_approach_date string, alerted_at timestamp, asteroid_name string, "
                "threat_score double, miss_distance_km double")


def precedence(prefix: str = "") -> Column:
    """Smaller comes first: the earliest landing (unknown ones last), then the highest score, the
    smallest distance and the smallest name."""
    landed, name, score, miss = (F.col(prefix + c) for c in COLUMNS[2:])
    return F.struct(landed.isNull().alias("unknown"), landed.alias("landed"), (-score).alias("minus_score"),
                    miss.alias("miss"), name.alias("name"))


def first_alerts(candidates: DataFrame) -> DataFrame:
    """The candidate that comes first for each approach."""
    return (candidates.groupBy(*KEY).agg(F.min_by(F.struct(*COLUMNS[2:]), precedence()).alias("first"))
            .select(*KEY, "first.*"))


def _worked_out(rows: DataFrame) -> DataFrame:
    """``rows`` behind a one-element generator, so that later steps use their values and don't repeat
    the expressions behind them, which would grow beyond what Spark compiles."""
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def alerts(lines: DataFrame) -> DataFrame:
    """One alert for each approach that landed ``lines`` report with a high threat."""
    landed = ("first_landed_at",)
    rows = neo.approaches(neo.parse_objects(neo.bronze_records(lines, keep_parsed=True)), keep=landed)
    silver = _worked_out(neo.silver(_worked_out(rows), keep=landed))
    scored = neo.gold(silver, keep=landed).withColumnRenamed("first_landed_at", "alerted_at").select(*COLUMNS)
    return first_alerts(_worked_out(scored).where(threat_band("threat_score") == "high"))


def not_yet_raised(new: DataFrame, raised: DataFrame) -> DataFrame:
    """The alerts of ``new`` that none of ``raised`` comes before."""
    earlier = raised.select(*(F.col(c).alias("_" + c) for c in COLUMNS))
    same = F.col(KEY[0]).eqNullSafe(F.col("_" + KEY[0])) & F.col(KEY[1]).eqNullSafe(F.col("_" + KEY[1]))
    return new.join(earlier, same & (precedence("_") <= precedence()), "left_anti")
