"""Column expressions shared by the feed jobs. None of them needs a Python UDF."""

from astrolake.functions.dates import month_start, parse_date
from astrolake.functions.json import json_object, json_text, object_reason
from astrolake.functions.layout import tile_at, tile_layout
from astrolake.functions.threat import threat_band, threat_rejection, threat_score
from astrolake.functions.urls import (
    content_type,
    image_ref,
    key_extension,
    object_key,
    s3_bucket,
    s3_key,
    s3_to_https,
    url_extension,
    url_path,
)

__all__ = [
    "content_type", "image_ref", "json_object", "json_text", "key_extension", "month_start",
    "object_key", "object_reason", "parse_date", "s3_bucket", "s3_key", "s3_to_https",
    "threat_band", "threat_rejection", "threat_score", "tile_at", "tile_layout",
    "url_extension", "url_path",
]
