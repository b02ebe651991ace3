"""Cleaning expressions against cases with known results and laws they must keep."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streetcourt.functions import normalize_color, reorder_name, ticket_hour, title_case
from streetcourt.functions.numbers import is_ascii_digits, parse_decimal


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


HOUR_CASES = [
    ("0745A", 7), ("0745a", 7), ("07xxA", 7), ("07:45A", 7), ("0745P", 19), ("1205A", 0), ("0030A", 0),
    ("1205P", 12), ("0030P", 12), ("1330P", 25), ("-130A", -1), (None, None), ("", None), ("745A", None),
    ("0830", None), ("X830A", None), ("1.30A", None), ("0830Z", None), ("0830AM", None), ("0830A ", None),
    (" 730A", 7), ("7 30P", 19), ("+130P", 13),
]


def test_hour_cases(spark):
    values = [v for v, _ in HOUR_CASES]
    assert _apply(spark, values, ticket_hour) == [h for _, h in HOUR_CASES]


def test_hour_strict(spark):
    assert _apply(spark, ["1330P", "-130A", "0745P", "1159P"], lambda c: ticket_hour(c, strict=True)) == [None, None, 19, 23]


COLOR_CASES = [
    ("BK", "BLACK"), (" bk ", "BLACK"), ("Black", "BLACK"), ("\tbk", "BLACK"), ("BL", "BLUE"), ("BLK", "BLK"),
    (None, None), ("", None), ("   ", ""), ("sil ", "SILVER"), ("ＢＫ", "ＢＫ"),
]


def test_color_cases(spark):
    assert _apply(spark, [v for v, _ in COLOR_CASES], normalize_color) == [c for _, c in COLOR_CASES]


NAME_CASES = [
    ("leBRON james", "Lebron James", "Lebron James"),
    ("o'dell, pat", "O'Dell, Pat", "Pat O'Dell"),
    ("smith-jones, j.j.", "Smith-Jones, J.J.", "J.J. Smith-Jones"),
    ("vale,ann", "Vale,Ann", "Vale,Ann"),
    ("reed, jr., tom", "Reed, Jr., Tom", "Reed, Jr., Tom"),
    ("josé  ruiz ", "José  Ruiz ", "José  Ruiz "),
    ("maRCUS vell", "Marcus Vell", "Marcus Vell"),
    ("", None, ""),
    (None, None, None),
]


def test_name_cases(spark):
    values = [v for v, _, _ in NAME_CASES]
    assert _apply(spark, values, title_case) == [t for _, t, _ in NAME_CASES]
    assert _apply(spark, values, reorder_name) == [r for _, _, r in NAME_CASES]


def test_parse_decimal(spark):
    values = ["1.5", " 2.0 ", "NaN", "abc", "", None, "3", "-0.5", "1e2", ".5"]
    out = _apply(spark, values, parse_decimal)
    assert out[0] == 1.5 and out[1] == 2.0 and out[2] != out[2]
    assert out[3:6] == [None, None, None]
    assert out[6:] == [3.0, -0.5, 100.0, 0.5]


def test_numbers_read_the_whole_text(spark):
    assert _apply(spark, ["Infinity", "-Infinity", "1.5\n", "1e999x"], parse_decimal) == [None] * 4
    assert _apply(spark, ["12", "12\n", "", "1a", "１２"], is_ascii_digits) == [True, False, False, False, False]


_text = st.text(alphabet=st.sampled_from(list("0123456789AaPp :.-+xX\téßO'-, ")), max_size=9)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), _text), min_size=1, max_size=40))
def test_cleaned_values_stay_as_they_are(spark, values):
    values = [v and v.replace("ß", "s") for v in values]  # the capital of ß is two letters
    titled = _apply(spark, values, title_case)
    assert _apply(spark, titled, title_case) == titled
    assert [t is None for t in titled] == [not v for v in values]
    hours = _apply(spark, values, lambda c: ticket_hour(c, strict=True))
    assert all(h is None or (0 <= h <= 23 and v[-1] in "AaPp") for h, v in zip(hours, values, strict=True))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_raw_value_is_cleaned(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    colors = spark.read.parquet(f"{base}/parking_tickets.parquet").select(normalize_color("vehicle_color").alias("color"))
    assert colors.where("color != upper(color) OR color != trim(color) OR color IN ('BK', 'WH', 'GY')").count() == 0
    names = spark.read.parquet(f"{base}/shot_logs.parquet").select(reorder_name("closest_defender").alias("name")).distinct()
    assert names.where("name RLIKE '^[^,]*, [^,]*$' OR name RLIKE '(^|[^a-zA-Z\\\\p{L}])\\\\p{Ll}'").count() == 0
