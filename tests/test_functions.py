"""Test column expressions against Python's standard library parsers and hand-picked edge cases."""

import csv
import datetime
import io
import itertools
import random
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, struct, transform, when

from tests.support import make_df
from tillhouse.functions.csv_fields import has_valid_quoting, split_fields, unquote
from tillhouse.functions.dates import is_weekend, iso_week, parse_date, week_start
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.functions.numerals import to_number
from tillhouse.functions.text import is_placeholder, normalize, stored_length
from tillhouse.schema import ID, INT, MONEY


def evaluate(spark, texts, expression):
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    return dict(df.select("text", expression(col("text"))).collect())


def test_date_attributes_match_python_over_five_years(spark):
    days = [
        datetime.date(2019, 12, 25) + datetime.timedelta(days=offset)
        for offset in range(5 * 366)
    ]

    def get_date_attributes(text):
        day = parse_date(text)
        return struct(day, iso_week(day), is_weekend(day), week_start(day))

    dates_by_text = {f"{day.year}-{day.month}-{day.day}": day for day in days}
    for text, actual in evaluate(spark, dates_by_text, get_date_attributes).items():
        day = dates_by_text[text]
        monday = day - datetime.timedelta(days=day.weekday())
        assert tuple(actual) == (
            day,
            day.isocalendar().week,
            day.weekday() >= 5,
            monday,
        )


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2023",
        "2023-02-29",
        "2023-1-1 ",
        "2023-1-1\n",
        "2023-01-01T00",
        "02023-1-1",
        "٢٠٢٣-1-1",
    ]
    assert set(evaluate(spark, texts, parse_date).values()) == {None}
    assert set(
        evaluate(spark, texts, lambda text: is_weekend(parse_date(text))).values()
    ) == {False}


def test_parse_date_with_custom_format(spark):
    actual = evaluate(
        spark, ["14/08/2022", "2022-08-14"], lambda text: parse_date(text, "d/M/yyyy")
    )
    assert actual == {"14/08/2022": datetime.date(2022, 8, 14), "2022-08-14": None}


@pytest.mark.parametrize(
    "data_type, truncate, unit, low, high",
    [
        (INT, False, "1", -(2**31), 2**31 - 1),
        (ID, False, "1", -(2**63), 2**63 - 1),
        (ID, True, "1", -(2**63), 2**63 - 1),
        (MONEY, False, "0.01", Decimal("-99999999.99"), Decimal("99999999.99")),
    ],
)
def test_to_number_matches_python_decimal(spark, data_type, truncate, unit, low, high):
    integer_parts = [
        "",
        "0",
        "2",
        "007",
        "99999999",
        str(2**31 - 1),
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        "9" * 50,
    ]
    fractions = [
        "",
        ".",
        ".0",
        ".5",
        ".675",
        ".995",
        ".004" + "9" * 60,
        ".4" + "9" * 60,
        "e2",
        "d",
        "\n",
    ]
    texts = [
        "".join(parts)
        for parts in itertools.product(
            ["", " +", "-", "\t"], integer_parts, fractions, ["", "  "]
        )
    ]

    def compute_expected(text):
        if not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text):
            return None
        with localcontext(prec=200):
            number = Decimal(text).quantize(
                Decimal(unit), ROUND_DOWN if truncate else ROUND_HALF_UP
            )
        return number if low <= number <= high else None

    actual = evaluate(spark, texts, lambda text: to_number(text, data_type, truncate))
    assert actual == {text: compute_expected(text) for text in texts}


def fields_of(line):
    return when(has_valid_quoting(line), transform(split_fields(line), unquote))


def test_csv_fields_round_trip(spark):
    rng, expected = random.Random(0), {}
    for _ in range(1000):
        fields = [
            "".join(rng.choices('a", \\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert evaluate(spark, expected, fields_of) == expected


def test_detects_invalid_csv_quoting(spark):
    malformed_lines = ['"', 'a"b', '"a"b', ' "a"', '"a" ', '"a""', 'a,"b', '"""']
    assert set(evaluate(spark, malformed_lines, fields_of).values()) == {None}


def test_splits_long_lines_without_truncation(spark):
    line = '"' + 'ab""' * 50_000 + '"' + ",x" * 50_000
    assert evaluate(spark, [line], fields_of)[line] == ['ab"' * 50_000] + ["x"] * 50_000


def test_normalize_handles_unicode_case_and_whitespace(spark):
    texts = [
        "\u00a0 Ös  Ter\t",
        "\u2003İzmir\u3000",
        "ΟΔΟΣ\n",
        " ",
        "a" + " " * 50_000 + "b",
    ]
    assert evaluate(spark, texts, normalize) == {
        text: text.strip().lower() for text in texts
    }


def test_is_placeholder_is_case_sensitive_and_propagates_null(spark):
    expected = {
        "\u00a0NULL": True,
        "NaN ": True,
        "\t": True,
        " null": False,
        "x": False,
        None: None,
    }
    assert evaluate(spark, expected, is_placeholder) == expected


def test_stored_length_counts_code_points_without_trailing_spaces(spark):
    expected = {" 🍮é  ": 3, "a\t": 2, None: 0}
    assert evaluate(spark, expected, stored_length) == expected


@pytest.mark.parametrize(
    "first, step",
    [(-(10**10) + 1, 1), (-100_000, 1), (10**10 - 200_000, 1), (0, 49_999)],
)
def test_cents_round_trip_without_precision_loss(spark, first, step):
    amounts_df = spark.range(first, first + 200_000 * step, step).withColumn(
        "amount", from_cents(col("id")).cast(MONEY)
    )
    assert amounts_df.filter(to_cents(col("amount")) != col("id")).isEmpty()
