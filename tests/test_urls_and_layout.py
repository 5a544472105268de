"""URL, key and canvas expressions on hand-built values."""

from __future__ import annotations

from pyspark.sql import functions as F

from astrolake.functions.layout import tile_at, tile_layout
from astrolake.functions.urls import (content_type, image_ref, object_key, s3_bucket, s3_key,
                                      s3_to_https, url_extension, url_path)


def test_extension_and_content_type(spark):
    urls = ["https://h.example/a/b.c.jpg?x=1.2", "https://h.example/a/b.JPG", "https://h.example/a/b",
            "/a/b.png#frag", None, "https://h.example/x.jpeg", "https://h.example/p.gi-f"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select(url_path("u").alias("p"), url_extension("u").alias("e"),
                     content_type(url_extension("u")).alias("t"),
                     object_key("apod", "u", url_extension("u")).alias("k")).collect()
    assert [r.p for r in rows] == ["/a/b.c.jpg", "/a/b.JPG", "/a/b", "/a/b.png", None,
                                   "/x.jpeg", "/p.gi-f"]
    assert [r.e for r in rows] == ["jpg", "JPG", "/a/b", "png", None, "jpeg", "gi-f"]
    assert [r.t for r in rows][:4] == ["image/jpeg", "application/octet-stream",
                                       "application/octet-stream", "image/png"]
    assert rows[5].t == "image/jpeg"
    assert rows[2].k.endswith("/image/image.bin")
    assert rows[6].k.endswith("/image/image.bin")
    assert rows[1].k.endswith("/image/image.JPG")


def test_photo_key(spark):
    df = spark.createDataFrame([("2024-01-02", 7, "png")], "d string, i long, e string")
    assert df.select(object_key("mars", "d", "e", "i")).first()[0] == \
        "mars/date=2024-01-02/image/image_7.png"


def test_s3_uris(spark):
    df = spark.createDataFrame([("s3://b/k/x.jpg",), ("s3://b",), ("https://x/y",), (None,),
                                ("s3:///k",)], "u string")
    rows = df.select(s3_bucket("u").alias("b"), s3_key("u").alias("k"),
                     s3_to_https("u").alias("h")).collect()
    assert (rows[0].b, rows[0].k, rows[0].h) == ("b", "k/x.jpg", "https://b.s3.amazonaws.com/k/x.jpg")
    assert (rows[1].b, rows[1].k, rows[1].h) == (None, None, "s3://b")
    assert rows[2].h == "https://x/y" and rows[3].h is None
    assert rows[4].b is None


def test_image_ref_skips_empty(spark):
    df = spark.createDataFrame([("", "u"), (None, "u"), ("s", "u"), ("", "")], "a string, b string")
    assert [r[0] for r in df.select(image_ref("a", "b")).collect()] == ["u", "u", "s", None]


def test_layout_and_inverse(spark):
    df = spark.createDataFrame([(5, 3, 345, 175), (0, 3, 511, 511), (8, 3, 510, 100)],
                               "i int, n int, x int, y int")
    rows = df.select(tile_layout("i", "n").alias("l"), tile_at("x", "y", "n").alias("t")).collect()
    assert tuple(rows[0].l) == (1, 2, 340, 170, 170)
    assert rows[0].t == 5
    assert rows[1].t is None  # right and bottom margin of a 3x3 grid on 512 px
    assert rows[2].t is None  # x = 510 lies in the margin (3 x 170 = 510)


def _expected_extension(url):
    rest = url.split("://", 1)[1] if "://" in url else url
    path = ("/" + rest.split("/", 1)[1]) if "://" in url and "/" in rest else ("" if "://" in url else rest)
    path = path.split("?", 1)[0].split("#", 1)[0]
    return path.rsplit(".", 1)[-1]


def test_extension_rule_on_generated_urls(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    part = st.text(alphabet="abcXYZ019._-", min_size=0, max_size=8)
    urls = []

    @settings(max_examples=60, deadline=None)
    @given(part, part, part, st.sampled_from(["", "?v=1.2", "#f.x", "?a=b.c#d"]))
    def collect(host, d, name, tail):
        urls.append(f"https://{host or 'h'}.example/{d}/{name}{tail}")

    collect()
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(url_extension("u")).collect()]
    assert got == [_expected_extension(u) for u in urls]
    keys = [r[0] for r in df.select(object_key("apod", F.lit("d"), url_extension("u"))).collect()]
    for u, k in zip(urls, keys):
        ext = _expected_extension(u)
        want = ext if ext and all(c.isascii() and c.isalnum() for c in ext) else "bin"
        assert k == f"apod/date=d/image/image.{want}"
