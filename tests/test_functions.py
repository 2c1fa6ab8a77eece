from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from headgate.functions.csv_records import split_record
from headgate.functions.json_values import (
    json_type,
    get_json_field,
    parse_object,
    string_value,
)
from headgate.functions.ratios import percent
from headgate.functions.text import normalized_email
from headgate.functions.timestamps import (
    HOUR,
    ceil_to,
    floor_to,
    format_with_micros,
    timestamp_ntz_literal,
    parse_plain_time,
    parse_zoned_time,
    week_start,
)
from tests.support import make_df


def evaluate_function(spark, func, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", func(F.col("value"))).collect())


def test_split_record_requires_exact_field_count(spark):
    # The truncated and incorrectly quoted records are synthetic.
    cases = {
        "a, b ,c": ["a", " b ", "c"],
        '"a,""b""","",': ['a,"b"', None, None],
        '"' + '""' * 50_000 + '",b,c': ['"' * 50_000, "b", "c"],
        "a,b": None,
        "a,b,c,d": None,
        'a,b,"c': None,
        "": None,
        None: None,
    }
    assert evaluate_function(spark, lambda text: split_record(text, 3), cases) == cases


def test_parse_object_requires_single_complete_json_object(spark):
    # The malformed documents are synthetic.
    valid = ["{}", ' {"a": [1, {"b": "]"}]}\n']
    invalid = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate_function(spark, lambda text: parse_object(text).isNotNull(), cases)
        == cases
    )


def test_json_value_types_are_preserved(spark):
    def get_type_and_value(text):
        value = get_json_field(parse_object(text), "a")
        return F.array(json_type(value), string_value(value))

    cases = {
        '{"a": "7"}': ["string", "7"],
        '{"a": 7}': ["number", None],
        '{"a": 7.5}': ["number", None],
        '{"a": 7e300}': ["number", None],
        '{"a": false}': ["boolean", None],
        '{"a": null}': ["null", None],
        '{"a": {"a": "x"}}': ["object", None],
        '{"a": ["x"]}': ["array", None],
        '{"A": "x"}': [None, None],
    }
    assert evaluate_function(spark, get_type_and_value, cases) == cases


def test_parse_plain_time_rejects_invalid_values_and_formats(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-01-01",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00.0",
        "2024-01-01T00:00:00",
    ]
    cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert evaluate_function(spark, parse_plain_time, cases) == cases


def test_parse_zoned_time_converts_to_utc(spark):
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.5+05:30": datetime(2023, 12, 31, 18, 30, 0, 500000),
        "2024-01-01T23:45:00-00:30": datetime(2024, 1, 2, 0, 15),
        "2024-01-01T00:00:00": None,
        "2024-01-01T00:00:00.Z": None,
        "2024-01-01T00:00:00+0530": None,
        "2024-02-30T00:00:00Z": None,
    }
    assert evaluate_function(spark, parse_zoned_time, cases) == cases


def test_timestamp_arithmetic_ignores_session_timezone_and_works_before_epoch(spark):
    def apply_timestamp_functions(ts):
        return F.struct(
            floor_to(ts, HOUR),
            ceil_to(ts, HOUR),
            week_start(ts),
            format_with_micros(ts),
        )

    dst_gap_hour = datetime(2024, 3, 10, 2)
    epoch = datetime(1970, 1, 1)
    cases = {
        dst_gap_hour: (
            dst_gap_hour,
            dst_gap_hour,
            date(2024, 3, 4),
            "2024-03-10 02:00:00.000000",
        ),
        epoch
        - timedelta(seconds=0.5): (
            epoch - HOUR,
            epoch,
            date(1969, 12, 29),
            "1969-12-31 23:59:59.500000",
        ),
    }
    assert (
        evaluate_function(spark, apply_timestamp_functions, cases, "timestamp_ntz")
        == cases
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    ist_time = datetime(
        2024, 1, 1, 11, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert spark.range(1).select(timestamp_ntz_literal(ist_time)).first()[
        0
    ] == datetime(2024, 1, 1, 6)


def test_percent_rounds_half_up(spark):
    cases = {201: 1.01, 29: 0.15, 0: 0.0, 20_000: 100.0}
    assert (
        evaluate_function(
            spark,
            lambda numerator: percent(numerator, F.lit(20_000), 2),
            cases,
            "bigint",
        )
        == cases
    )


def test_email_normalization_is_ascii_only(spark):
    cases = {"  Ann@X.org ": "ann@x.org", "É@x\t": "É@x\t", "n/a": None, None: None}
    assert evaluate_function(spark, normalized_email, cases) == cases
