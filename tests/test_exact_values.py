"""Numbers and names at the edges of their types."""

from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import requests as R


def _canonical(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.c for r in df.select("i", J.canonical(F.parse_json("t")).alias("c")).orderBy("i").collect()]


def test_large_integers_stay_apart(spark):
    a, b = _canonical(spark, "12345678901234567", "12345678901234568")
    assert a != b


def test_number_formatting_does_not_count(spark):
    assert len(set(_canonical(spark, "100", "1e2", "100.0"))) == 1
    assert len(set(_canonical(spark, "[1e2]", "[100]", "[ 100.00 ]"))) == 1
    assert len(set(_canonical(spark, '{"a":1.0,"b":2}', '{"b":2.0,"a":1}'))) == 1


def test_numbers_compare_by_value_at_every_depth(spark):
    assert len(set(_canonical(spark, *(f'{{"a":[[{{"b":[{n}]}}]]}}' for n in ("1", "1e0", "10.0e-1", "0.1E+1", "1.000"))))) == 1
    assert len(set(_canonical(spark, "1e-20", "2e-20", "-1e-20", "1", "10", "0.1"))) == 6
    assert len(set(_canonical(spark, "0", "0.0", "-0", "0e5"))) == 1
    assert len(set(_canonical(spark, "123456789012345678901.5", "123456789012345678901.25"))) == 2


def test_digits_inside_strings_are_text(spark):
    assert len(set(_canonical(spark, r'"1.0"', r'"1"', "1", r'"a\"1.0"', r'"a\"1"', r'["\\", 1.0]', r'["\\", 2]', r'{"1.0": 1}', r'{"1": 1}'))) == 9
    long = "1.0 " * 50_000 + r"\n" * 50_000
    assert _canonical(spark, f'["{long}", 1.0]', f'["{long}", 1e0]')[0].endswith(",1e0]")


def test_file_name_must_end_with_the_suffix(spark):
    df = spark.createDataFrame([("3entry.json",), ("3entry.json\n",), ("3entry.json.bak",)], "name string")
    assert [r.name for r in df.where(F.col("name").rlike(R.SLOT_FILE_PATTERN)).collect()] == ["3entry.json"]
