"""Canonical ids and id order against independent Python implementations."""

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rubrica.functions.ids import canonical_id, id_order

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACES = " \t\n 　 "


def python_canonical(value):
    """The canonical id by exact fractions: any number of digits, exponents up to the documented limit."""
    text = (value or "").strip()
    if NUMBER.fullmatch(text):
        number = Fraction(text)
        return str(number.numerator) if number.denominator == 1 else text
    return text or None


ids = st.one_of(
    st.integers(-10 ** 25, 10 ** 25).map(str),
    st.builds(lambda a, z: f"{a}.{'0' * z}", st.integers(-10 ** 6, 10 ** 6), st.integers(0, 3)),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(0, 999), st.integers(0, 999)),
    st.builds(lambda a, e: f"{a}e{e}", st.integers(-99000, 99000), st.integers(-30, 60)),
    st.builds(lambda z, a: "0" * z + str(a), st.integers(1, 4), st.integers(0, 999)),
    st.text(alphabet="0123456789.-+eQ_ ab", max_size=8),
    st.none(),
)
padded = st.builds(lambda s, l, r: None if s is None else l + s + r, ids, st.text(SPACES, max_size=2),
                   st.text(SPACES, max_size=2))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(padded, min_size=1, max_size=40))
def test_canonical_id_matches_decimal_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.c for r in df.orderBy("i").select(canonical_id("v").alias("c")).collect()]
    assert got == [python_canonical(v) for v in values]
    again = df.select(canonical_id("v").alias("c")).select(canonical_id("c").alias("c2"), "c")
    assert all(r.c == r.c2 for r in again.collect())


def test_canonical_examples(spark):
    cases = {"1.0": "1", " 007 ": "7", "1e3": "1000", "1.5": "1.5", "Q-12": "Q-12", "-0": "0", "  ": None,
             "12.": "12", "+5": "5", "1_000": "1_000", "inf": "inf", "1e25": "1" + "0" * 25, "1e-20": "1e-20",
             "1.0000000000000000001": "1.0000000000000000001", "1e999999999": "1e999999999", "0e999999999": "0",
             "00123456789012345678901234567890": "123456789012345678901234567890"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.c for r in df.select("v", canonical_id("v").alias("c")).collect()}
    assert got == cases


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-10 ** 22, 10 ** 22).map(str), st.text("ab.1-Q", min_size=1, max_size=4)),
                min_size=1, max_size=30, unique=True))
def test_id_order_matches_python(spark, values):
    def key(v):
        return (0, int(v), "") if re.fullmatch(r"-?[0-9]+", v) else (1, 0, v)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in df.orderBy(*id_order(F.col("v"))).collect()]
    assert got == sorted(values, key=key)
