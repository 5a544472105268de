"""URL, object-key and storage-URI expressions.

Image files are stored under fixed keys derived from the feed, the date and, for rover
photos, the photo id, so a retried download overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of a URL: what follows the optional scheme and host, up to a query or fragment.
_URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"

# MIME types by extension, matched case-sensitively; anything else is a byte stream.
CONTENT_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"

# Extension used in an object key when the URL's own is not plain letters and digits.
FALLBACK_KEY_EXTENSION = "bin"

_S3_URI = r"^s3://([^/]+)/(.*)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """The URL's path, without scheme, host, query or fragment."""
    u = _c(url)
    return F.when(u.isNotNull(), F.regexp_extract(u, _URL_PATH, 1))


def url_extension(url: Column | str) -> Column:
    """Text after the last dot of the URL path, case kept; the whole path without a dot."""
    return F.substring_index(url_path(url), ".", -1)


def content_type(extension: Column | str) -> Column:
    """The MIME type of an extension, case-sensitive, with a byte-stream default."""
    ext = _c(extension)
    mapping = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, ext), F.lit(DEFAULT_CONTENT_TYPE))


def key_extension(extension: Column | str) -> Column:
    """The extension when it is only ASCII letters and digits, else ``bin``."""
    ext = _c(extension)
    return F.when(ext.rlike(r"^[A-Za-z0-9]+$"), ext).otherwise(F.lit(FALLBACK_KEY_EXTENSION))


def object_key(feed: str, date: Column | str, extension: Column | str,
               photo_id: Column | str | None = None) -> Column:
    """Storage key of an image: ``apod/date=D/image/image.EXT`` or
    ``mars/date=D/image/image_ID.EXT``."""
    name = F.lit("image") if photo_id is None else F.concat(
        F.lit("image_"), _c(photo_id).cast("string"))
    return F.concat(F.lit(f"{feed}/date="), _c(date), F.lit("/image/"), name, F.lit("."),
                    key_extension(extension))


def image_ref(*candidates: Column | str) -> Column:
    """The first candidate that is neither NULL nor empty."""
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in candidates])


def s3_bucket(uri: Column | str) -> Column:
    """Bucket of ``s3://BUCKET/KEY`` (non-empty bucket, a slash after it), else NULL."""
    u = _c(uri)
    return F.when(u.rlike(_S3_URI), F.regexp_extract(u, _S3_URI, 1))


def s3_key(uri: Column | str) -> Column:
    """Everything after the first slash that follows the bucket, else NULL."""
    u = _c(uri)
    return F.when(u.rlike(_S3_URI), F.regexp_extract(u, _S3_URI, 2))


def s3_to_https(uri: Column | str) -> Column:
    """``s3://b/k`` to ``https://b.s3.amazonaws.com/k``; other values unchanged."""
    u = _c(uri)
    return F.when(u.rlike(_S3_URI),
                  F.concat(F.lit("https://"), s3_bucket(u), F.lit(".s3.amazonaws.com/"), s3_key(u))
                  ).otherwise(u)
