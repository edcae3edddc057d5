"""Student answers that are right in value although they are listed as wrong."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rubrica.functions.ids import WHITESPACE_CLASS, strip_ws

# Sign; whole number and decimals, or whole part, numerator and denominator; unit.
ANSWER = (r"^(-?)(?:([0-9]+)(?:[.,]([0-9]+))?|(?:([0-9]+) +)?([0-9]+)/(0*[1-9][0-9]*))"
          rf"(?:[{WHITESPACE_CLASS}]*([\p{{L}}\x{{B2}}\x{{B3}}]+))?$")


def _parts(answer: Column) -> Column:
    return F.array(*[F.regexp_extract(answer, ANSWER, i) for i in range(1, 7)])


def fraction(parts: list[str]) -> tuple[int, int]:
    """Numerator and denominator of an answer from its parts (see ANSWER)."""
    sign, whole, decimals, mixed, above, below = parts
    if above:
        top, bottom = int(mixed or 0) * int(below) + int(above), int(below)
    else:
        top, bottom = int(whole + decimals), 10 ** len(decimals)
    return -top if sign else top, bottom


@F.arrow_udf(BooleanType())
def _same_value(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether two answers are equal as exact fractions, compared by cross-multiplication."""
    sys.set_int_max_str_digits(0)  # answers may have any length
    out = []
    for a, b in zip(first.to_pylist(), second.to_pylist()):
        if a is None or b is None:
            out.append(None)
            continue
        (p, q), (r, s) = fraction(a), fraction(b)
        out.append(p * s == r * q)
    return pa.array(out, pa.bool_())


def check_wrong_answers(items: DataFrame) -> DataFrame:
    """dataset_name, source_row and ``verdict`` per item: how its wrong answer compares with the correct one.

    'missing' if either is null or blank, 'unreadable' if either is no number with an
    optional unit, 'same' if their values are equal and their units agree or one has
    none, else 'different'. Only answers that differ as texts are compared in Python.
    """
    rows = items.select("dataset_name", "source_row", strip_ws("Jawaban").alias("right"), strip_ws("Jawaban_Salah").alias("wrong"))
    right, wrong = F.col("right"), F.col("wrong")
    missing = (F.coalesce(right, F.lit("")) == "") | (F.coalesce(wrong, F.lit("")) == "")
    readable = right.rlike(ANSWER) & wrong.rlike(ANSWER)
    compared = readable & (right != wrong)
    units = [F.lower(F.regexp_extract(c, ANSWER, 7)) for c in (right, wrong)]
    rows = rows.withColumns({"missing": missing, "readable": readable,
                             "units_agree": (units[0] == units[1]) | (units[0] == "") | (units[1] == ""),
                             "equal": (right == wrong) | _same_value(F.when(compared, _parts(right)), F.when(compared, _parts(wrong)))})
    verdict = (F.when(F.col("missing"), "missing").when(~F.col("readable"), "unreadable")
               .when(F.col("equal") & F.col("units_agree"), "same").otherwise("different"))
    return rows.select("dataset_name", "source_row", verdict.alias("verdict"))
