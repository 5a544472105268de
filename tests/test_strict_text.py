"""Only whole JSON values and plain decimal numbers are accepted."""

from pyspark.sql import functions as F

from astrolake.functions.json import json_array, json_object, json_text
from astrolake.operators.neo import _number
from astrolake.session import accept_repeated_keys


def test_text_after_a_json_value_is_malformed(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = ['{"id":"1"}', ' {"id":"1"} ', '{"id":"2"}}', '{"id":"3"} {"id":"4"}', '{"id":"5"} junk }',
             '{"id":"6"},{"id":"7"}', '[1]', '', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    kept = {r.i for r in df.where(json_object("t").isNotNull()).collect()}
    assert kept == {0, 1}
    arrays = spark.createDataFrame([("[1, 2]",), ("[1] oops ]",), ("{}",)], "t string")
    assert [r.t for r in arrays.where(json_array("t").isNotNull()).collect()] == ["[1, 2]"]


def test_numbers_are_plain_decimals(spark):
    texts = ["1.5", " -2e3 ", ".5", "7.", "1.5d", "10f", "0x1p3", "n/a", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.orderBy("i").select(_number(F.col("t")).alias("n")).collect()]
    assert got == [1.5, -2000.0, 0.5, 7.0, None, None, None, None, None, None]


def test_an_object_may_repeat_a_key(spark):
    accept_repeated_keys(spark)
    df = spark.createDataFrame([('{"id": "1", "id": "2"}',)], "t string")
    assert df.select(json_text(json_object("t"), "$.id").alias("id")).first().id == "2"
