"""Gold layer: silver rows with image features (pictures, rover photos) under a fixed
schema. Extra fields never reach the output; missing ones are typed NULLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.functions.urls import image_ref
from astrolake.operators import apod, mars
from astrolake.operators.images import FEATURE_COLUMNS, attach_features

FEATURE_TYPES = {
    "average_color_r": "int", "average_color_g": "int", "average_color_b": "int",
    "image_hash": "string", "classification": "string",
    "classification_confidence": "double", "image_width": "int", "image_height": "int",
}
APOD_GOLD = apod.SILVER_COLUMNS + FEATURE_COLUMNS
MARS_GOLD = mars.SILVER_COLUMNS + FEATURE_COLUMNS


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Impose a schema: listed columns in order, cast; absent ones NULL; others dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(c).cast(t) if c in have else F.lit(None).cast(t)).alias(c)
                       for c, t in columns.items()])


def gold_apod(silver_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Picture rows enriched by the image at ``s3_path``, else at ``image_url``."""
    rows = silver_rows.withColumn("_ref", image_ref("s3_path", "image_url"))
    types = dict(silver_rows.dtypes)
    types.update(FEATURE_TYPES)
    return conform(attach_features(rows, features, "_ref"), {c: types[c] for c in APOD_GOLD})


def gold_mars(silver_rows: DataFrame, features: DataFrame, fallback: str | None = None
              ) -> DataFrame:
    """Rover rows enriched by the image at ``s3_path``; ``fallback`` names a second
    reference column (none by default, so a photo never stored gets no features)."""
    refs = ["s3_path"] + ([fallback] if fallback else [])
    rows = silver_rows.withColumn("_ref", image_ref(*refs))
    types = dict(silver_rows.dtypes)
    types.update(FEATURE_TYPES)
    return conform(attach_features(rows, features, "_ref"), {c: types[c] for c in MARS_GOLD})
