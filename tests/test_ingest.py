"""Ingestion end to end with a made-up transport and downloader: landed tables in the
shape the jobs read, then silver and gold over them."""

from __future__ import annotations

import json
import os
import sys

import numpy as np
from pyspark import cloudpickle

from astrolake.operators import apod, gold, images, mars, neo
from astrolake.plans import ingest
import png_writer
from png_writer import encode_png

# The made-up transport and downloader below run in Python workers, which cannot import
# test modules; ship them (and the PNG writer they use) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(png_writer)

# Made-up feed bodies for the test.
APOD_BODY = json.dumps([
    {"date": "2024-01-01", "title": " A ", "media_type": "image", "url": "https://x.example/a.png"},
    {"date": "2024-01-02", "title": "B", "media_type": "video", "url": "https://x.example/v",
     "thumbnail_url": "https://x.example/t.JPG"},
    {"date": "2024-01-03", "title": "C", "media_type": "other"},
])
NEO_BODY = json.dumps({"near_earth_objects": {"2024-01-01": [
    {"id": "1", "name": "N1", "estimated_diameter": {"kilometers": {
        "estimated_diameter_min": 0.2, "estimated_diameter_max": 0.4}},
     "is_potentially_hazardous_asteroid": False,
     "close_approach_data": [{"close_approach_date": "2024-01-01",
                              "relative_velocity": {"kilometers_per_hour": "50000"},
                              "miss_distance": {"kilometers": "1000000"},
                              "orbiting_body": "Earth"}]}]}})


def _mars_body(day):
    return json.dumps({"photos": [
        {"id": 10 + int(day[-1]), "sol": 1, "camera": {"id": 2, "full_name": " Cam "},
         "img_src": f"https://x.example/m{day}.png", "earth_date": day,
         "rover": {"name": "Rover", "status": "active"}}]})


def transport(url):
    if "planetary/apod" in url:
        return 200, APOD_BODY
    if "neo/rest" in url:
        return 200, NEO_BODY
    if "earth_date=2024-01-03" in url:
        return 500, "oops"
    day = url.split("earth_date=")[1][:10]
    return 200, _mars_body(day)


def downloader(url):
    if url.endswith(".JPG"):
        raise IOError("not found")
    return encode_png(np.full((4, 4, 3), 50, np.uint8), 2)


def test_land_download_and_enrich(spark, scratch):
    landed = ingest.land_feeds(spark, "2024-01-01", "2024-01-03",
                               os.path.join(scratch, "raw"), transport, api_key="K")
    assert landed["apod_responses"].count() == 1
    assert landed["neo_lines"].count() == 1
    assert landed["mars_pages"].count() == 2  # the failed day lands no page
    assert landed["responses"].where("http_status = 500").count() == 1
    base = "file://" + os.path.join(scratch, "images")
    got = ingest.download_planned_images(spark, landed["apod_responses"], landed["mars_pages"],
                                      base, downloader)
    assert got["stored"].count() == 4 and got["stored"].where("error is not null").count() == 1
    assert got["apod_manifest"].count() == 1 and got["mars_manifest"].count() == 2
    feats = images.image_features(got["image_files"])
    silver_a = apod.silver(apod.bronze_entries(landed["apod_responses"]), got["apod_manifest"])
    g = gold.gold_apod(silver_a, feats).collect()
    assert len(g) == 3
    assert sorted(r.average_color_r for r in g if r.average_color_r is not None) == [50]
    gm = gold.gold_mars(mars.silver(landed["mars_pages"], got["mars_manifest"]), feats).collect()
    assert len(gm) == 2 and all(r.average_color_g == 50 for r in gm)
    gn = neo.gold(neo.silver_from_lines(landed["neo_lines"])).collect()
    assert len(gn) == 1 and abs(gn[0].threat_score - 0.1900002) < 1e-12


def test_failed_refetch_keeps_the_archived_answer(spark, tmp_path):
    # The answers are made up for the test.
    path = str(tmp_path / "archive")
    good = ingest.land_feeds(spark, "2024-01-01", "2024-01-01", path, transport=lambda *a, **k: (200, "[]"))
    assert {r.http_status for r in good["responses"].collect()} == {200}
    again = ingest.land_feeds(spark, "2024-01-01", "2024-01-01", path, transport=lambda *a, **k: (500, "down"))
    assert {r.http_status for r in again["responses"].collect()} == {200}
