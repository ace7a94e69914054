"""Edge-case tests for column functions, with ANSI mode on and off. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from tests.support import assert_rows_equal, create_fact_df, line, collect_rows
from tillhouse.functions import dates, numbers, text
from tillhouse.functions.measures import ratio, total, has_multiple_values
from tillhouse.session import overridden
from tillhouse.sources.lookups import literal_table


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def check(spark):
    def check_cases(function, cases, data_type="string"):
        input_df = literal_table(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(collect_rows(input_df.select("value", function(col("value")))))
            == cases
        )

    return check_cases


def test_normalize(check):
    check(
        lambda value: text.normalize(value, trim=True),
        {" Nova ": "Nova", "\tNova ": "\tNova ", None: None},
    )
    check(
        lambda value: text.normalize(value, trim=True, case="lower"),
        {" FÊTE10 ": "fête10", "  ": ""},
    )
    check(lambda value: text.normalize(value, case="upper"), {" café": " CAFÉ"})
    check(
        lambda value: text.normalize(value, case="title"),
        {"SATURDAY": "Saturday", " sun-DAY x": " Sun-day X"},
    )


def test_character_filters(check):
    check(text.alnum_only, {"no-va@1": "nova1", "@@": "", "é٣": "", None: None})
    check(text.digits_only, {"+1 (22) 3": "1223", "٣": ""})


def test_recode_matches_whole_values_and_does_not_chain(check):
    cases = {"a": "b", "b": "c", "A": "A", "aa": "aa", None: None}
    check(lambda value: text.recode(value, {"a": "b", "b": "c"}), cases)


def test_flags(check):
    check(
        lambda value: text.flag_in(value, ["Sunday"]),
        {"Sunday": 1, " Sunday": 0, None: 0},
    )
    check(text.flag_present, {"": 1, "x": 1, None: 0})


def test_parse_integers(check):
    valid = {
        "250g": 250,
        "250 g": 250,
        "+7": 7,
        "\t-7\n": -7,
        "0": 0,
        "00000000000012": 12,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2kg",
        "250G",
        "7.5g",
        "7.",
        "1e2",
        "2147483648",
        "",
        "g",
        "\x017",
        "٣",
        "1 2",
        None,
    ]
    check(
        lambda value: numbers.parse_number(value, "int", strip="g"),
        valid | dict.fromkeys(invalid),
    )
    check(
        lambda value: numbers.parse_number(value, "int", words={"Two": 2}),
        {"Two": 2, "3": 3, "two": None},
    )
    check(
        lambda value: numbers.parse_number(value, "bigint"),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )


def test_parse_floating_point_numbers(check):
    valid = {
        "$19.99": 19.99,
        "$ 5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1.5E2": -150.0,
        "1" + "0" * 40: 1e40,
    }
    invalid = [
        "$1,200",
        "TBD",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "5d",
        "5f",
        "0x1p3",
        ".",
        "1e",
        "$",
        None,
    ]
    check(
        lambda value: numbers.parse_number(value, "double", strip="$"),
        valid | dict.fromkeys(invalid),
    )
    check(
        lambda value: numbers.parse_number(value, "float", decimal=","),
        {"12,5": 12.5, "12.5": 12.5, "1,234,5": None, "12,5 cm": None, "1e39": None},
    )


def test_extract_number(check):
    check(
        numbers.extract_number,
        {
            "USD -3.5": -3.5,
            "1,5": 15.0,
            "Rs. 5": 0.5,
            "₹7": 7.0,
            "n/a": None,
            "-": None,
        },
    )


def test_magnitude(check):
    check(numbers.magnitude, {-5: 5, 5: 5, None: None, -(2**31): 2**31}, "int")
    check(
        lambda value: numbers.magnitude(value, kind="int", default=0),
        {-5: 5, None: 0, -(2**31): 0},
        "int",
    )


def test_round_up_returns_null_on_bigint_overflow(check):
    cases = {
        0.1: 1,
        -0.9: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        float("inf"): None,
        None: None,
    }
    check(numbers.round_up, cases, "double")


def test_parse_date_enforces_field_widths(check):
    invalid = [
        "31-02-2025",
        "2-8-2025",
        "02-08-25",
        " 02-08-2025",
        "02-08-2025\n",
        "2025-08-02",
        "01-01-0000",
        None,
    ]
    cases = {
        "02-08-2025": date(2025, 8, 2),
        "29-02-2024": date(2024, 2, 29),
    } | dict.fromkeys(invalid)
    check(lambda value: dates.parse_date(value, "dd-MM-yyyy"), cases)


def test_timestamps_are_parsed_as_utc_in_either_format(check):
    valid = {
        "2025-03-09 02:30:05": datetime(2025, 3, 9, 2, 30, 5),
        "09-03-2025 14:05": datetime(2025, 3, 9, 14, 5),
    }
    invalid = [
        "2025-03-09T14:05:30",
        "2025-03-09",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025/03/09",
        None,
    ]
    formats = [dates.ISO_TIMESTAMP, "dd-MM-yyyy HH:mm"]
    check(
        lambda value: dates.parse_timestamp(value, *formats),
        valid | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("pattern", ["d-M-yyyy", "dd MMM yyyy", "HH:mm"])
def test_parse_date_rejects_variable_width_or_incomplete_patterns(pattern):
    with pytest.raises(ValueError, match="must hold"):
        dates.parse_date(col("value"), pattern)


def test_calendar_labels(check):
    check(dates.date_key, {date(2025, 8, 2): 20250802, None: None}, "date")
    check(dates.month_name, {date(2025, 8, 1): "August", None: None}, "date")
    check(dates.day_name, {date(2025, 3, 9): "Sunday"}, "date")
    check(
        lambda value: dates.period_label("Week", value, lit(2025)),
        {5: "Week5-2025", None: ""},
        "int",
    )


def test_hour_and_date_functions_use_utc(spark):
    df = literal_table(spark, [(-1,), (3600,), (None,)], "seconds bigint")
    df = df.select(timestamp_seconds("seconds").alias("moment"))
    assert_rows_equal(
        df.select(
            dates.hour_of_day("moment"),
            dates.hour_start("moment"),
            expr(dates.utc_date_sql("moment")),
        ),
        [
            (23, datetime(1969, 12, 31, 23), date(1969, 12, 31)),
            (1, datetime(1970, 1, 1, 1), date(1970, 1, 1)),
            (None, None, None),
        ],
    )


def test_amounts_follow_floating_point_evaluation_order(spark):
    cases = {
        ("2", "50", "10", "5", "USD"): (100.0, 10, 95.0, 124),
        ("1", "100", "7", "0", "INR"): (100.0, 8, 92.0, 2),
        ("3", "10.5", "10", "1.25", " gbp "): (31.5, 4, 28.75, 50),
        ("1", "31", "0", "0", "SGD"): (31.0, 0, 31.0, 32),
        ("-1", "100", "2.5", "0", "USD"): (-100.0, -2, -98.0, -126),
        ("1", "100", "0", "0", "EUR"): (100.0, 0, 100.0, None),
        ("1", "100", None, "5", "USD"): (100.0, None, None, None),
        ("1", "1e30", "0", "0", "USD"): (1e30, 0, 1e30, None),
    }
    fields = [
        "quantity",
        "unit_price",
        "discount_pct",
        "tax_amount",
        "unit_price_currency",
    ]
    fact_df = create_fact_df(spark, [line(**dict(zip(fields, case))) for case in cases])
    assert collect_rows(
        fact_df.select(
            "gross_amount", "discount_amount", "net_amount", "net_amount_sgd"
        )
    ) == [*cases.values()]


def test_measures(spark):
    rows = [("a", None), ("a", None), ("b", 1), ("b", None), ("c", 2), ("c", 2)]
    input_df = literal_table(spark, rows, "k string, v int")
    actual_df = input_df.groupBy("k").agg(
        total("v"), ratio(lit(1), total("v")), has_multiple_values("v")
    )
    assert_rows_equal(
        actual_df, [("a", 0, None, False), ("b", 1, 1.0, True), ("c", 4, 0.25, False)]
    )
