"""Generated inputs: Spark rules agree with a plain Python restatement."""

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions import cleaning as rules
from storelens.functions.values import is_number_text, text_to_long

from .expected_sales import py_device, py_gender, py_location, py_payment

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ASCII_SPACE = " \t\n\x0b\f\r"


def py_text_to_long(text):
    if text is None:
        return None
    trimmed = text.strip(_ASCII_SPACE)
    if not _NUMBER.fullmatch(trimmed):
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        ctx.Emax = decimal.MAX_EMAX
        ctx.Emin = decimal.MIN_EMIN
        value = decimal.Decimal(trimmed)
        if abs(value) >= 10**20:
            return None
        whole = int(value.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    return whole if -(2**63) <= whole < 2**63 else None


number_text = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789+-.eE ,\t"), max_size=12),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,22}(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
)
word = st.sampled_from(["m", "male", "F", "FEMALE", " Male", "Mobile", "phone", "TABLET", "pc", "Desktop", "credit",
                        "DEBIT", "cash", "Online", "pay", "Voucher", "kandy", "ZÉLIA", "point", "", " ", "\t", "x"])
phrase = st.one_of(st.none(), st.lists(word, max_size=4).map(" ".join), st.lists(word, max_size=3).map("".join))


@settings(max_examples=8, deadline=None)
@given(st.lists(number_text, min_size=40, max_size=40))
def test_text_numbers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(text_to_long(F.col("x")).alias("n"), is_number_text(F.col("x")).alias("ok")).collect()
    for value, row in zip(values, rows):
        assert row.n == py_text_to_long(value), value
        if value is not None:
            assert row.ok == bool(_NUMBER.fullmatch(value.strip(_ASCII_SPACE))), value


@settings(max_examples=8, deadline=None)
@given(st.lists(phrase, min_size=40, max_size=40))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    x = F.col("x")
    rows = df.select(
        rules.normalize_gender(x).alias("g"),
        rules.normalize_device(x).alias("d"),
        rules.normalize_payment(x).alias("p"),
        rules.normalize_location(x).alias("l"),
    ).collect()
    for value, row in zip(values, rows):
        assert (row.g, row.d, row.p, row.l) == (py_gender(value), py_device(value), py_payment(value), py_location(value)), value
