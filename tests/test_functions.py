"""Column cleansers on small hand-made values, including odd ones."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimforge.functions import parse as P
from dimforge.functions import text as T
from dimforge.plans import cleaning
from dimforge.plans.cleaning import clean_text_columns


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = run(spark, T.normalize_text, ["the palm-hills_apt", "B&B intl twr", "Nile Res.", "o'neil 5th", "--", "", None, "res.y",
                                        "  the  x", "-the x", "APTS block"])
    assert got == ["Palm Hills Apartments", "B And B International Tower", "Nile Residences.", "O'Neil 5Th",
                   None, None, None, "Residencesy", "X", "The X", "Apartments Block"]


def test_expand_abbreviations_keeps_other_text(spark):
    got = run(spark, T.expand_abbreviations, ["The Res. Twr", "res.y", "apts", "the", "THE  apt", None])
    assert got == ["residences. tower", "residencesy", "apartments", "the", "apartments", None]


def test_title_case_agrees_with_unicode_on_what_a_cased_letter_is(spark):
    values = ["ùªb", "1ªb c", "élan d'été"]
    assert run(spark, T.title_case, values) == [v.title() for v in values]


def test_title_case(spark):
    got = run(spark, T.title_case, ["o'neil 5th", "HELLO wORLD", "مرحبا abc", "", None])
    assert got == ["O'Neil 5Th", "Hello World", "مرحبا Abc", "", None]


def test_strip_escaped_controls(spark):
    got = run(spark, T.strip_escaped_controls, ["aX0081b", "a&#x81;b", "a&#x0081;b", "aU+001fb", "a\\u0009b", "a\\x9Fb",
                                                "aX0041b", "ax0081b", "a&#x100;b", None])
    assert got == ["ab", "ab", "ab", "ab", "ab", "ab", "aX0041b", "ax0081b", "a&#x100;b", None]


def test_decode_percent(spark):
    got = run(spark, T.decode_percent, ["%D8%B1%D9%8A%D9%81", "a%20b", "%D8%B1+x", "%FF%D8%B1", "100%", None])
    assert got == ["ريف", "a%20b", "ر+x", "%FF%D8%B1", "100%", None]


def test_repair_mojibake(spark):
    got = run(spark, T.repair_mojibake, ["Ø¨Ø±Ø¬", "CafÃ©", "plain", "Ù\u0081ÙŠÙ„Ø§", "ø¨ø±ø¬", None])
    assert got == ["برج", "CafÃ©", "plain", "فيلا", "برج", None]


def test_strip_controls(spark):
    got = run(spark, T.strip_controls, ["a\tb", "a\u0085b�", "  a   b ", "\t", None])
    assert got == ["ab", "ab", "a b", "", None]


def test_clean_text_undoes_workbook_damage(spark):
    got = run(spark, T.clean_text, ["new\tcairo", "new\ncairo", "new_x000D_cairo", "Ù_x0081_ÙŠÙ„Ø§"])
    assert got == ["New Cairo", "New Cairo", "New Cairo", "فيلا"]


@pytest.mark.parametrize("raw,want", [
    ("2024 3 7", dt.datetime(2024, 3, 7)), ("7 3 2024", dt.datetime(2024, 3, 7)),
    ("2024-3-7", dt.datetime(2024, 3, 7)), ("07/03/2024", dt.datetime(2024, 3, 7)),
    ("2024 03 07 10:11:12", dt.datetime(2024, 3, 7, 10, 11, 12)), ("03/25/2024", dt.datetime(2024, 3, 25)),
    ("7/3/24", dt.datetime(2024, 3, 7)), ("March 7, 2024", dt.datetime(2024, 3, 7)),
    ("7/3/2024 2:05 pm", dt.datetime(2024, 3, 7, 14, 5)),
    ("2024-03-07T10:11:12-02:00", dt.datetime(2024, 3, 7, 12, 11, 12)),
    ("2024-03-07 10:11:12.000000", dt.datetime(2024, 3, 7, 10, 11, 12)),
    ("31/02/2024", None), ("soon", None), ("null", None), (" NaN ", None), ("", None), (None, None),
])
def test_parse_dates(spark, raw, want):
    assert run(spark, P.parse_dates, [raw]) == [want]


def test_parse_booleans_text(spark):
    got = run(spark, lambda c: P.parse_booleans(c), ["Yes", "on", "1.0", "N", "off", "0", "2", "1d", "maybe", "", " TRUE ", None])
    assert got == [True, True, True, False, False, False, None, None, None, None, True, None]


def test_parse_booleans_numeric(spark):
    from pyspark.sql.types import DoubleType

    got = run(spark, lambda c: P.parse_booleans(c, DoubleType()), [1.0, 0.0, 2.0, float("nan"), None], "double")
    assert got == [True, False, None, None, None]


def test_integral_to_long(spark):
    got = run(spark, P.integral_to_long, [3.0, 3.5, float("nan"), float("inf"), 1e20, None], "double")
    assert got == [3, None, None, None, None, None]


def test_cleaning_sends_each_text_through_needed_steps_only(spark, monkeypatch):
    values = ["NILE view 5", "برج النيل", "the palm-hills_apt", "8pm", "", None, "Ø¨Ø±Ø¬", "a&#x81;b", " x  res", "new_x000D_cairo", "100%"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in clean_text_columns(df, ["v"]).collect()]
    assert got == run(spark, T.clean_text, values)

    def fail(c):
        return F.when(c.isNotNull(), F.raise_error(F.lit("a repair step saw sound text")).cast("string"))

    monkeypatch.setattr(cleaning, "REPAIR_STEPS", [fail])
    sound = df.where("v in ('NILE view 5', 'برج النيل', 'the palm-hills_apt', '8pm')")
    assert [r[0] for r in clean_text_columns(sound, ["v"]).collect()] == ["Nile View 5", "برج النيل", "Palm Hills Apartments", "8Pm"]


def test_quick_cleaning_equals_the_full_cleanser(spark):
    # Made-up text from pieces that the steps treat specially.
    pieces = ["the", "THE ", "res", "apt", "x", "Palm", "5", "th", "12", "X00", "x00", "_x000D_", "-", "_", "/", "&", " ", "  ", "\t", "\r\n", "\xa0", "برج", "ن", ".", "'", ":", "(", "$", "#", "+", "é", "\u2028", "\x85", "\\x1f", "&#x1f;", "%D8%B1"]
    chosen = random.Random(4)
    values = ["X0012", "tower X001f", "-the x", *("".join(chosen.choices(pieces, k=chosen.randrange(1, 7))) for _ in range(4000))]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in clean_text_columns(df, ["v"]).collect()] == run(spark, T.clean_text, values)


def test_separators_and_inner_word_starts_need_no_repair(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "REPAIR_STEPS", [lambda c: F.when(c.isNotNull(), F.raise_error(F.lit("a repair step saw sound text")).cast("string"))])
    df = spark.createDataFrame([("follow\tup",), ("no\xa0answer ",), ("AROUND 6 O'CLOCK",), ("sat & sun, 5:30pm",)], "v string")
    assert [r[0] for r in clean_text_columns(df, ["v"]).collect()] == ["Follow Up", "No Answer", "Around 6 O'Clock", "Sat And Sun, 5:30Pm"]


def test_dates_are_only_parsed_by_layouts_that_may_fit(spark, monkeypatch):
    parse = P._ntz_from_pattern

    def traced(s, pattern):
        return F.when(F.lit(pattern.startswith("d M yyyy")) & s.startswith("05 15"), F.raise_error(F.lit("no such month")).cast("timestamp_ntz")).otherwise(parse(s, pattern))

    monkeypatch.setattr(P, "_ntz_from_pattern", traced)
    assert run(spark, P.parse_dates, ["05/15/2025", "15/05/2025"]) == [dt.datetime(2025, 5, 15)] * 2
