from pyspark.sql import functions as F

from gridledger.functions.names import match_key
from gridledger.functions.parsing import format_utc_date, parse_utc_date, parse_integer


def apply_conversion(spark, convert, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", convert(F.col("text"))).collect())


def test_parse_integer_accepts_only_valid_integers(spark):
    valid = {
        " 24": 24,
        "007": 7,
        "+3  ": 3,
        "-2147483648": -(2**31),
        "000000000000000000001": 1,
    }
    invalid = dict.fromkeys(
        [None, "", " ", "24.0", "PPD", "1e1", "2147483648", "7\n", "\t7", "٧", "- 1"]
    )
    assert apply_conversion(spark, parse_integer, valid | invalid) == valid | invalid


def test_parse_utc_date_accepts_only_valid_dates(spark):
    valid = {
        "2020-1-5": "2020-01-05",
        "2020-02-29": "2020-02-29",
        "0001-01-01": "0001-01-01",
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2021-02-29",
            "2020-13-01",
            "0000-01-01",
            "2020-01",
            "2020-01-05T00:00",
        ]
    )
    assert (
        apply_conversion(
            spark, lambda text: format_utc_date(parse_utc_date(text)), valid | invalid
        )
        == valid | invalid
    )


def test_parse_utc_date_returns_midnight_utc(spark):
    expected = {"1970-01-01": 0, "1969-12-31": -86_400}
    assert (
        apply_conversion(
            spark, lambda text: F.unix_seconds(parse_utc_date(text)), expected
        )
        == expected
    )


def test_match_key_normalizes_names(spark):
    expected = {
        "St. Café 61ers": "stcafe61ers",
        "CAFÉ": "cafe",
        "ﬁve²": "five2",
        "--": "",
        None: None,
    }
    assert apply_conversion(spark, match_key, expected) == expected
