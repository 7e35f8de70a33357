import pytest
from pyspark.sql import functions as F

from tidemark.functions import json as J

CASES = [
    ("[]", True),
    ("null", True),
    ('{"error":"no"}', True),
    ('{"a":1} x', True),
    (' {"a":1} ', True),
    ("", False),
    ("   ", False),
    ("<html>", False),
    ('{"a":1', False),
    ("[{}.{}]", False),
    ('{"a":1,"a":2}', False),
    ('{"a":NaN}', False),
    ('{"a":Infinity}', False),
]


@pytest.mark.parametrize("text,valid", CASES)
def test_validity_of_text_and_bytes(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(J.is_valid_text(F.col("t")).alias("a"), J.is_valid_bytes(F.col("t").cast("binary")).alias("b")).first()
    assert (r.a, r.b) == (valid, valid)


def test_invalid_utf8_and_null_are_invalid(spark):
    df = spark.createDataFrame([(bytes([0x22, 0xFF, 0x22]),), (None,)], "b binary")
    assert [r.v for r in df.select(J.is_valid_bytes(F.col("b")).alias("v")).collect()] == [False, False]


def test_typed_getters_are_strict(spark):
    body = '{"i":12,"s":"12","f":1.5,"e":1e2,"b":true,"n":null,"big":12345678901234567890123}'
    v = J.parse_text(F.lit(body))
    r = spark.range(1).select(
        J.json_int(J.field(v, "i")).alias("i"),
        J.json_int(J.field(v, "s")).alias("s_as_int"),
        J.json_int(J.field(v, "big")).alias("big"),
        J.json_number(J.field(v, "f")).alias("f"),
        J.json_number(J.field(v, "e")).alias("e"),
        J.json_number(J.field(v, "b")).alias("b_as_num"),
        J.json_string(J.field(v, "n")).alias("n"),
        J.json_string(J.field(v, "missing")).alias("missing"),
        J.json_bool(J.field(v, "b")).alias("b"),
    ).first()
    assert (r.i, r.s_as_int, r.big, r.f, r.e, r.b_as_num, r.n, r.missing, r.b) == (12, None, None, 1.5, 100.0, None, None, None, True)
