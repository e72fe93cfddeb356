"""Column expressions: masks, integer text, trimming, labels, folding and dates."""

import datetime as dt

from pyspark.sql import functions as F

from bulkload.functions import text as TX


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_permission_mask_is_case_sensitive_substring_once(spark):
    texts = ["READ", "UNREAD", "read", "READ READ", "DELETED", "CREATE,READ,UPDATE,DELETE", "UPDATE;READ", None, ""]
    assert _eval(spark, texts, TX.permission_mask) == [2, 2, 0, 2, 8, 15, 6, 0, 0]


def test_int32_text(spark):
    texts = [" 6 ", "007", "-2147483648", "+2147483647", "2147483648", "7.0", "abc", "", "\t12\n", "- 5", None,
             "00000000000000000000001"]
    assert _eval(spark, texts, TX.parse_int32) == [6, 7, -2147483648, 2147483647, None, None, None, None, 12, None, None, 1]
    assert _eval(spark, texts, TX.is_int32_text) == [True, True, True, True, False, False, False, False, True, False, None, True]


def test_trim_strips_only_spaces(spark):
    # Tab and no-break space are made-up padding that must survive.
    texts = ["  a  ", "\ta\t", " a", "   ", None, " a b "]
    assert _eval(spark, texts, TX.trim_spaces) == ["a", "\ta\t", " a", "", None, "a b"]


def test_trim_twice_equals_once(spark):
    texts = [" x ", "  ", "\t y \t"]
    assert _eval(spark, texts, lambda c: TX.trim_spaces(TX.trim_spaces(c))) == _eval(spark, texts, TX.trim_spaces)


def test_enum_label_is_exact(spark):
    assert _eval(spark, ["USER", "user", " USER", "USER ", None], TX.is_label) == [True, False, False, False, True]


def test_fold_strips_unicode_space_and_case(spark):
    texts = ["[OWNER] ", " Reviewer\t", "　x ", "CLM_Money"]
    assert _eval(spark, texts, TX.fold) == ["[owner]", "reviewer", "x", "clm_money"]


def test_whitespace_classes(spark):
    texts = [" a", "a\t", "a b", "plain", " "]
    assert _eval(spark, texts, TX.is_padded) == [True, False, False, False, False]
    assert _eval(spark, texts, TX.has_control) == [False, True, False, False, False]
    assert _eval(spark, texts, TX.has_unicode_space) == [False, False, True, False, True]
    assert _eval(spark, ["   ", "", " a", None], TX.is_blank) == [True, False, False, None]


def test_batch_date_and_utc_date(spark):
    assert _eval(spark, ["grant-migration-311024-00905.csv"], TX.batch_date) == [dt.date(2024, 10, 31)]
    ts = [dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc)]
    assert _eval(spark, ts, TX.utc_date, "timestamp") == [dt.date(2024, 3, 1)]


def test_describe_service_skips_null(spark):
    assert _eval(spark, ["claims", None], lambda c: TX.describe_service(c, " sample description")) == [
        "claims sample description",
        " sample description",
    ]
