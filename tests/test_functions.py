import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from opsgauge.functions import numbers, times
from opsgauge.functions.ladders import ThresholdClassifier, exact_match_classifier
from opsgauge.session import create_local_dataframe
from opsgauge.settings import Settings
from tests.support import collect_column, collect_single_row, values


@pytest.fixture(
    params=[("UTC", "true"), ("Asia/Kathmandu", "false")],
    ids=["utc-ansi", "other-zone-lenient"],
)
def any_session(request, configure):
    time_zone, ansi_enabled = request.param
    configure(
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        }
    )


def assert_maps(spark, column_fn, input_type, expected):
    df = create_local_dataframe(
        spark, [{"x": value} for value in expected], f"x {input_type}"
    )
    assert (
        dict(
            zip(
                expected,
                collect_column(df.select(column_fn("x").alias("y")), "y"),
                strict=True,
            )
        )
        == expected
    )


def round_half_up(value: Fraction, scale: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**scale + Fraction(1, 2)), value)
        / 10**scale
    )


def test_iso_timestamps_are_parsed_strictly(spark, any_session):
    valid_cases = {
        "2024-01-30T08:15:00Z": datetime(2024, 1, 30, 8, 15),
        "2024-01-30T08:15:00.123456+05:30": datetime(2024, 1, 30, 2, 45, 0, 123456),
        "2024-02-29T23:00:00.5-08:00": datetime(2024, 3, 1, 7, 0, 0, 500000),
    }
    invalid_inputs = (
        None,
        "",
        "2024-01-30",
        "2024-01-30T08:15:00",
        "2024-01-30 08:15:00Z",
        "2023-02-29T08:15:00Z",
        "2024-01-30T24:00:00Z",
        "2024-01-30T08:15:60Z",
        "2024-01-30T08:15:00.1234567Z",
        "2024-01-30T08:15:00Z\n",
        " 2024-01-30T08:15:00Z",
    )
    assert_maps(
        spark,
        times.parse_iso_time,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_other_time_formats_are_parsed_strictly_as_utc(spark, any_session):
    timestamp = datetime(2024, 1, 30, 8, 15)
    assert_maps(
        spark,
        times.parse_plain_time,
        "string",
        {"2024-01-30 08:15:00": timestamp, "2024-1-30 08:15:00": None},
    )
    probe_cases = {
        "2024-01-30 08:15:00.000000 UTC": timestamp,
        "2024-01-30 08:15:00.000000 CET": None,
    }
    assert_maps(spark, times.parse_probe_time, "string", probe_cases)
    assert_maps(
        spark,
        times.parse_compact_date,
        "string",
        {"20240130": timestamp.date(), "20240231": None, "2024013": None},
    )
    assert_maps(
        spark,
        times.from_epoch_millis,
        "bigint",
        {1706602500999: timestamp, 2**63 - 1: None, None: None},
    )


def test_syslog_timestamp_infers_year_from_received_date(spark, any_session):
    expected = {
        "Jan  2 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "Dec 31 23:59:59": datetime(2023, 12, 31, 23, 59, 59),
        **dict.fromkeys(["jan 02 03:04:05", "Jan 32 03:04:05", "Feb 29 03:04:05"]),
        **dict.fromkeys(["Jan 02 3:04:05", "xJan 02 03:04:05"]),
    }
    assert_maps(
        spark,
        lambda x: times.parse_syslog_time(x, F.lit(date(2024, 1, 2))),
        "string",
        expected,
    )


def test_calendar_arithmetic_uses_utc(spark, any_session):
    timestamp = times.parse_iso_time(F.lit("2024-01-30T23:50:10Z"))
    day = times.utc_date(timestamp)
    result_df = spark.range(1).select(
        day,
        times.utc_midnight(day),
        times.time_bucket_start(timestamp, times.HOUR),
        times.format_utc_time(timestamp),
    )
    assert values(result_df) == [
        (date(2024, 1, 30), datetime(2024, 1, 30), datetime(2024, 1, 30, 23), "23:50")
    ]


def test_numbers_and_booleans_are_parsed_strictly(spark, any_session):
    int_cases = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "2.5", " 7", "n/a", "٣"]),
    }
    assert_maps(spark, numbers.parse_int, "string", int_cases)
    decimal_cases = {
        "-1.50": -1.5,
        "3": 3.0,
        **dict.fromkeys(["1e3", ".5", "5.", "NaN", "1d", "?"]),
    }
    assert_maps(spark, numbers.parse_decimal, "string", decimal_cases)
    assert_maps(
        spark,
        numbers.parse_boolean,
        "string",
        {"TRUE": True, "False": False, "yes": None, " true": None},
    )
    assert_maps(
        spark, numbers.finite, "double", {1.5: 1.5, math.nan: None, -math.inf: None}
    )


def test_mean_rounds_exact_value_half_up(spark, any_session):
    rng = random.Random(1)
    groups = [
        [1.005],
        [0.1, 0.2, 0.15, 0.05],
        [-1.005],
        [2.675, None],
        [123456789012.345, 123456789012.345],
    ]
    for magnitude in (1, 1000, 10**7, 10**10):
        groups += [
            [rng.randrange(-200 * magnitude, 200 * magnitude) / 200 for _ in range(2)]
            for _ in range(60)
        ]
    df = create_local_dataframe(
        spark,
        [{"g": g, "x": x} for g, xs in enumerate(groups) for x in xs],
        "g int, x double",
    )
    exact_groups = [[Fraction(repr(x)) for x in xs if x is not None] for xs in groups]
    expected = [
        (g, round_half_up(sum(xs) / len(xs), 2)) for g, xs in enumerate(exact_groups)
    ]
    assert values(df.repartition(3).groupBy("g").agg(numbers.mean("x", 2))) == expected


def test_aggregates_handle_empty_input(spark, any_session):
    result_df = spark.range(0).agg(
        numbers.mean("id", 1).alias("mean"),
        numbers.total("id").alias("total"),
        numbers.percent(F.count("*"), F.count("*"), 1).alias("share"),
    )
    assert collect_single_row(result_df) == {"mean": None, "total": 0, "share": None}


def test_classifier_uses_first_matching_threshold_and_default_for_null(spark):
    classifier = ThresholdClassifier(">", ((2, "high"), (1, "medium")), "low")
    assert_maps(
        spark,
        classifier,
        "double",
        {2.001: "high", 2.0: "medium", 1.0: "low", None: "low"},
    )
    assert_maps(spark, exact_match_classifier({}, "other"), "string", {"a": "other"})


def test_settings_apply_overrides_and_reject_unknown_keys():
    as_of = datetime.fromisoformat("2024-01-31T01:00:00+02:00")
    classifier_config = {"test": "<", "steps": [[10, "BAD"]], "otherwise": "FINE"}
    settings = Settings.from_overrides(
        as_of, {"score_health": classifier_config, "lookback_days": 1}
    )
    assert (settings.today, settings.lookback_midnight.day) == (date(2024, 1, 30), 29)
    assert settings.score_health.otherwise == "FINE"
    with pytest.raises(ValueError, match="scor_health"):
        Settings.from_overrides(as_of, {"scor_health": classifier_config})


@pytest.mark.parametrize(
    ("numbers_in", "expected"),
    [
        ([1e20, 2.0], 5e19),
        ([1e308, 1e308, None], 1e308),
        ([1e20, -1e20, 1.0], 0.3),
        ([9e14] * 3, 9e14),
    ],
)
def test_mean_includes_very_large_values(spark, numbers_in, expected):
    df = create_local_dataframe(
        spark, [{"x": number} for number in numbers_in], "x double"
    )
    assert values(df.agg(numbers.mean("x", 1), numbers.mean_of_ratios("x", 1))) == [
        (expected, expected)
    ]


def test_safe_divide_handles_sum_beyond_fixed_point_range(spark):
    totals_df = spark.sql("SELECT cast(1e30BD AS decimal(38,0)) AS total, 4 AS count")
    assert values(totals_df.select(numbers.safe_divide("total", "count", 1))) == [
        (2.5e29,)
    ]
