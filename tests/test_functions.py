import hashlib
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from martwright.functions import text, times
from martwright.functions.keys import surrogate_key
from martwright.functions.orders import decode_status
from martwright.sources.csv_records import split_fields
from martwright.sources.tables import create_local_df


def evaluate(spark, expression, inputs) -> dict:
    """Map each input to the expression's result, passing inputs in the string column `value`."""
    df = create_local_df(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", expression).collect())


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    df = create_local_df(spark, [(1, 2), (1, None), (None, 1)], "a bigint, b int")
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    assert keys == [
        hashlib.md5(raw).hexdigest() for raw in (b"1-2", b"1-_null_", b"_null_-1")
    ]


def test_decode_status_requires_exact_match(spark):
    expected = {
        "F": "fulfilled",
        "P": "partially_fulfilled",
        "f": None,
        "O ": None,
        None: None,
    }
    assert evaluate(spark, expr(decode_status("value")), expected) == expected


def test_normalise_statement(spark):
    expected = {
        " SELECT  a1,\t'it''s 5'\r\nFROM T ": "select a?, ? from t",
        "select 'never closed 12": "select 'never closed ?",
        "ÄB 1.5": "Äb ?.?",
        "x '" + "''" * 50_000 + "'": "x ?",
    }
    assert evaluate(spark, text.normalise_statement("value"), expected) == expected


def test_split_csv_fields(spark):
    expected = {
        "": [None],
        "a,,": ["a", None, None],
        '"a,b",c': ["a,b", "c"],
        '"a"",\n""b",""': ['a",\n"b', None],
        '5" pipe,6" pipe': ['5" pipe', '6" pipe'],
    }
    assert evaluate(spark, split_fields("value"), expected) == expected


def test_parse_json_object_accepts_only_complete_valid_objects(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}, {}',
        '{"a": "x"}]}',
        "{'a': 'x'}",
        "",
    ]
    malformed += [
        '{"a": "x"}],"b":[1',
        '{"a": "x"},{}],"b":[1',
        '{}],"body":[{"a": "x"}',
    ]
    expected = {'\n{"b": [1], "a": "\\u00e4"}\n': "ä", '[{"a": "x"}]': None, None: None}
    expected |= dict.fromkeys(malformed)
    assert (
        evaluate(spark, text.parse_json_object("value", "a string").a, expected)
        == expected
    )


def test_time_arithmetic_ignores_session_timezone(spark):
    dst_gap_time = datetime(1998, 4, 5, 2, 30)
    df = spark.range(1).select(times.timestamp_ntz_literal(dst_gap_time).alias("at"))
    earlier = times.timestamp_ntz_literal(datetime(1998, 4, 5, 1, 30, 0, 1))
    result_df = df.withColumn("zoned", timestamp_seconds(lit(86_400))).select(
        times.seconds_between(earlier, col("at")),
        times.seconds_between(col("at"), earlier),
        times.period_index("at", timedelta(hours=1)) % 24,
        times.to_utc_ntz("zoned"),
    )
    assert tuple(result_df.first()) == (3599, -3599, 2, datetime(1970, 1, 2))


def test_timezone_aware_datetimes_are_converted_to_utc():
    berlin_summer = timezone(timedelta(hours=2))
    assert times.as_utc(datetime(1998, 7, 1, 4, tzinfo=berlin_summer)) == datetime(
        1998, 7, 1, 2
    )
