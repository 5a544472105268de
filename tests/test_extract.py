"""Fetching, recorded answers, and bronze records of all three feeds."""

from __future__ import annotations

import json
import os

import pytest

from astrolake.operators import extract
from astrolake.plans import ingest
from astrolake.sources import bronze, feeds, storage

ANSWERS = "feed string, start_date string, end_date string, attempt int, http_status int, body string"


def test_requests_are_repeated_until_one_succeeds(spark, tmp_path):
    """The made-up host counts calls in files, as every request may run in another process."""
    folder = str(tmp_path)

    def transport(url):
        day = url.split("date=")[1][:10]
        calls = sum(name.startswith(day) for name in os.listdir(folder))
        open(os.path.join(folder, f"{day}-{calls}"), "w").close()
        status = {"2024-01-01": [200], "2024-01-02": [429, 200], "2024-01-03": [503, 500, 500], "2024-01-04": [404]}[day]
        return status[calls], "{}"

    plan = feeds.plan_requests(spark, "2024-01-01", "2024-01-04").where("feed = 'mars'")
    got = {r.start_date[-1]: (r.http_status, r.attempts) for r in feeds.fetch(plan, transport, wait=0).collect()}
    assert got == {"1": (200, 1), "2": (200, 2), "3": (500, 3), "4": (404, 1)}
    assert feeds.fetch(plan.limit(0), transport).count() == 0
    assert feeds.fetch(plan, transport).rdd.getNumPartitions() == 4


def test_recorded_answers_stand_in_for_the_network(spark):
    day = ("mars", "2024-01-0{}", "2024-01-0{}")
    rows = [(1, 1, 503, None), (1, 2, 200, "b"), (1, 3, 200, "c"), (2, 1, None, None), (2, 2, 500, "x"), (4, 1, None, None)]
    answers = spark.createDataFrame([("mars", f"2024-01-0{d}", f"2024-01-0{d}", *r) for d, *r in rows]
                                    + [("mars", "2024-01-01", "2024-01-02", 1, 200, "other range")], ANSWERS)
    plan = feeds.plan_requests(spark, "2024-01-01", "2024-01-04").where(f"feed = '{day[0]}'")
    got = {r.start_date[-1]: (r.http_status, r.body, r.error, r.attempts) for r in feeds.replay(plan, answers).collect()}
    assert got == {"1": (200, "b", None, 2), "2": (500, "x", "status 500", 2), "3": (None, None, "no answer", None),
                   "4": (None, None, "no answer", 1)}


def test_records_and_problems(spark):
    # Feed bodies made up for the test.
    bodies = [
        ("apod", 200, '[{"date": "2024-01-01", "n": 1}, {"date": "2024-01-01", "n": 2}, {"date": ""}, {"n": 3}, 4, {"date": 5}]'),
        ("mars", 200, '{"photos": [], "other": "\\u00e9"}'), ("mars", 200, '{"photos": [{"id": 1}]'), ("mars", 200, '{"photos": 1}'),
        ("mars", 500, '{"photos": []}'), ("neo", 200, '{"near_earth_objects": {"d2": [{"id": "1"}, {"id": "1"}, 7], "d1": [], "d3": null}}'),
        ("neo", 200, '{"near_earth_objects": []}'), ("neo", None, None), ("apod", 200, '{"date": "2024-01-01"}')]
    rows = [(f, f"s{i}", f"e{i}", None, status, body, None, None, 1) for i, (f, status, body) in enumerate(bodies)]
    responses = spark.createDataFrame(rows, feeds.RESPONSE_SCHEMA)
    got = sorted((r.feed, r.date, json.dumps(json.loads(r.record))) for r in extract.feed_records(responses).collect())
    assert got == [("apod", "2024-01-01", '{"date": "2024-01-01", "n": 2}'), ("mars", "s1", '{"photos": [], "other": "\\u00e9"}'),
                   ("neo", "d2", '{"id": "1"}'), ("neo", "d2", '{"id": "1"}')]
    problems = {r.start_date: r.problem for r in extract.problems(responses).collect()}
    assert problems == {"s4": "no answer", "s7": "no answer", **dict.fromkeys(["s2", "s3", "s6", "s8"], "unreadable body")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extracted_records_equal_plain_parsing(spark, data_dir, tmp_path, folder):
    root, lake = os.path.join(data_dir, folder), str(tmp_path / "lake")
    responses = ingest.recorded_responses(spark, root).collect()
    expected = []
    for r in responses:
        try:
            body = json.loads(r.body) if r.http_status == 200 else {}
        except ValueError:
            continue
        if r.feed == "apod" and isinstance(body, list):
            expected += [("apod", d, e) for d, e in {e["date"]: e for e in body if e.get("date")}.items()]
        elif r.feed == "mars" and "photos" in body:
            expected.append(("mars", r.start_date, body))
        elif r.feed == "neo":
            expected += [("neo", d, o) for d, objects in body.get("near_earth_objects", {}).items() for o in objects]

    def comparable(rows):
        return sorted((f, d, json.dumps(e, sort_keys=True)) for f, d, e in rows)

    got = [(r.feed, r.date, json.loads(r.record)) for r in ingest.extract_feeds(spark, root, lake).collect()]
    assert comparable(got) == comparable(expected) and len(got) > 100
    ingest.extract_feeds(spark, root, lake)
    for feed in ("apod", "mars", "neo"):
        stored = [(feed, r.feed_date, json.loads(r.line)) for r in bronze.scan_lines(spark, f"{lake}/bronze", feed).collect()]
        assert comparable(stored) == comparable(e for e in expected if e[0] == feed)


def test_images_are_stored_whole_or_not_at_all(spark, tmp_path):
    schema = ", ".join(["source string, date string, id long, image_url string, content_type string, object_key string"])
    planned = spark.createDataFrame([("mars", "2024-01-01", i, f"u{i}", "image/png", f"mars/image_{i}.png") for i in range(5)], schema)
    answers = spark.createDataFrame([("u0", 200, bytearray(b"abc")), ("u1", 404, bytearray(b"page")), ("u2", 200, None), ("u3", None, None)],
                                    "url string, http_status int, content binary")
    for _ in range(2):
        got = {r.id: r for r in storage.store_answers(planned, answers, str(tmp_path)).collect()}
    assert [got[i].error for i in range(5)] == [None, "status 404", None, "no answer", "no answer"]
    assert {p.name: p.read_bytes() for p in (tmp_path / "mars").iterdir()} == {"image_0.png": b"abc", "image_2.png": b""}
