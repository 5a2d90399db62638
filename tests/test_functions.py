"""Tests for column expressions on boundary values. The malformed numbers, dates and JSON are synthetic."""

import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import session_settings, parse_utc
from turnstile.functions import parsing, rounding, times
from turnstile.operators.summaries import create_summary_df


def evaluate(spark, column_func, values, data_type="string"):
    df = create_summary_df(spark, enumerate(values), f"position int, value {data_type}")
    return (
        df.orderBy("position")
        .select(column_func(col("value")))
        .toArrow()[0]
        .to_pylist()
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_ansi_mode")
class TestParsing:
    def test_plain_decimal(self, spark):
        cases = {" -12.50 ": -12.5, "+7": 7.0} | dict.fromkeys(
            ["1e3", "NaN", "1,000", "5.", ".5", "5d", "5\n", "", None]
        )
        assert evaluate(spark, parsing.plain_decimal, cases) == list(cases.values())

    def test_whole_number(self, spark):
        cases = {
            " 2019.00 ": 2019,
            "-2147483648": -(2**31),
            "2147483648": None,
            "2019.5": None,
            "2018/19": None,
        }
        assert evaluate(spark, parsing.whole_number, cases) == list(cases.values())

    def test_iso_date(self, spark):
        cases = {"2024-02-29": datetime.date(2024, 2, 29)}
        cases |= dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-09 ",
                "2024-02-09T00:00",
                "0000-01-01",
                "2024",
            ]
        )
        assert evaluate(spark, parsing.iso_date, cases) == list(cases.values())

    def test_strict_json_rejects_malformed_input(self, spark):
        cases = {' ["a", null] ': ["a", None], "[]": []}
        cases |= dict.fromkeys(
            ['["a"', '["a"] x', '["a"]]', '["a"], ["b"]', "['a']", '{"a": 1}', "", None]
        )
        assert evaluate(
            spark, lambda text: parsing.parse_strict_json(text, "array<string>"), cases
        ) == list(cases.values())


def test_report_rounding_tolerates_floating_point_error(spark):
    near_ties = [0.24999999999999997, 0.25, -0.25, 0.35000000000000003, 0.2499]
    assert evaluate(
        spark, lambda x: rounding.round_half_away(x, 1), near_ties, "double"
    ) == [0.3, 0.3, -0.3, 0.4, 0.2]
    assert evaluate(
        spark, lambda x: rounding.round_half_even(x, 1), near_ties, "double"
    ) == [0.2, 0.2, -0.2, 0.4, 0.2]


def test_local_date_accounts_for_dst(spark):
    kickoffs = [
        "2024-03-10 04:30:00 UTC",
        "2024-03-11T04:30:00Z",
        "2024-03-11 04:30:00",
        "2024-02-30 04:30:00 UTC",
    ]
    local_dates = evaluate(
        spark,
        lambda text: times.to_local_date(
            times.parse_kickoff(text), lit("America/New_York")
        ),
        kickoffs,
    )
    assert local_dates == [
        datetime.date(2024, 3, 9),
        datetime.date(2024, 3, 11),
        None,
        None,
    ]


def test_kickoff_in_session_time_zone_dst_gap_is_preserved(spark):
    kickoff = ["2024-03-10 02:30:00 UTC"]
    assert evaluate(
        spark, lambda text: times.format_to_minute(times.parse_kickoff(text)), kickoff
    ) == ["2024-03-10 02:30"]
    assert evaluate(
        spark, lambda text: times.utc_to_instant(times.parse_kickoff(text)), kickoff
    ) == [parse_utc("2024-03-10 02:30")]
