"""History of fields in made-up JSON records."""

from __future__ import annotations

import datetime as dt

from astrolake.operators import fields

DAY = [dt.date(2024, 1, d) for d in range(1, 5)]


def test_nested_fields_types_and_dates(spark):
    rows = [("a", DAY[2], '{"k": {"n": 1, "N": null}, "list": [{"x": 1}, {"x": 2.5}, "t", [true]]}'),
            ("a", DAY[0], '{"k": {"n": "1"}, "list": []}'),
            ("a", None, '{"k": {"n": 7}, "k": {"n": 8}}'),
            ("b", DAY[3], '{"k": false, "half \\ud83d": 1' + "0" * 5000 + "}"),
            ("b", None, '{"late": 1}'), ("b", DAY[1], "{}")]
    df = spark.createDataFrame(rows, "feed string, date date, record string").repartition(3)
    got = {(r.feed, r.path, r.type): (r.records, r.first_date, r.last_date) for r in fields.field_history(df).collect()}
    assert got == {
        ("a", "k", "object"): (3, DAY[0], DAY[2]), ("a", "k.n", "number"): (2, DAY[2], DAY[2]),
        ("a", "k.n", "string"): (1, DAY[0], DAY[0]), ("a", "k.N", "null"): (1, DAY[2], DAY[2]),
        ("a", "list", "array"): (2, DAY[0], DAY[2]), ("a", "list[]", "object"): (1, DAY[2], DAY[2]),
        ("a", "list[]", "string"): (1, DAY[2], DAY[2]), ("a", "list[]", "array"): (1, DAY[2], DAY[2]),
        ("a", "list[].x", "number"): (1, DAY[2], DAY[2]), ("a", "list[][]", "boolean"): (1, DAY[2], DAY[2]),
        ("b", "k", "boolean"): (1, DAY[3], DAY[3]), ("b", "half ?", "number"): (1, DAY[3], DAY[3]),
        ("b", "late", "number"): (1, None, None)}
    assert fields.field_history(df.limit(0)).count() == 0
