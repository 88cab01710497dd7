import statistics
from datetime import datetime

import pytest

from tapelens.functions import clock, exprs, numbers
from tapelens.functions.text import quoted, render_template, strip_whitespace
from tapelens.operators.parsing import with_json_object
from tests.rows import at, by_key


def evaluate(spark, expression: str):
    return spark.range(1).selectExpr(expression).toArrow()[0][0].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-13T16:05:00Z",
        "2025-03-13T16:05:00.5+00:00",
        "2025-03-09T02:30:00-04:00",
        "2025-03-13T16:05:00.1234567+23:59",
        "1969-12-31T23:59:59.999999-00:30",
    ],
)
def test_parse_iso_handles_utc_offsets(spark, text):
    assert evaluate(spark, clock.parse_iso(quoted(text))) == datetime.fromisoformat(
        text
    )


def test_parse_iso_defaults_to_utc(spark):
    assert evaluate(spark, clock.parse_iso("'2025-03-09T02:30:00'")) == at(
        "2025-03-09 02:30"
    )


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-13",
        "2025-03-13 16:05:00",
        "2025-03-13T16:05:60Z",
        "2025-02-29T16:05:00Z",
        "2025-03-13T16:05:00.Z",
        "2025-03-13T16:05:00+0100",
        "2025-03-13T16:05:00+24:00",
        "2025-03-13T16:05:00Z\n",
        "0000-01-01T00:00:00",
    ],
)
def test_parse_iso_returns_null_for_invalid_timestamps(spark, text):
    assert evaluate(spark, clock.parse_iso(quoted(text))) is None


@pytest.mark.parametrize("text", ["2025-03-09 02:30:00.120000", "1969-12-31 23:59:59"])
def test_timestamp_parts_are_in_utc(spark, text):
    timestamp = at(text)
    literal = clock.timestamp_literal(timestamp)
    assert evaluate(spark, clock.utc_date(literal)) == timestamp.date()
    assert evaluate(spark, clock.utc_hour(literal)) == timestamp.hour
    assert evaluate(spark, clock.utc_minute(literal)) == timestamp.minute
    assert evaluate(spark, clock.format_iso(literal)) == timestamp.isoformat()


@pytest.mark.parametrize(
    "values",
    [
        [7, 7, 7],
        [-5, 3, -11, 0],
        [10**15, 10**15 + 1, 10**15 + 2],
        [2**63 - 1, 1, 1, 1, 1],
        [0] * 63 + [1],
        [9 * 10**18 + n for n in range(50)],
        [2**63 - 1, -(2**63)] * 20,
        [2**62 - 1, 2**62] * 20,
    ],
)
def test_stddev_from_moments_is_exact(spark, values):
    df = spark.range(1).selectExpr(
        f"explode(CAST(array{tuple(values)} AS ARRAY<BIGINT>)) AS v"
    )
    stddev = (
        df.agg(*exprs(*numbers.moment_aggregates("v")))
        .selectExpr(numbers.sample_stddev())
        .first()[0]
    )
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-15, abs=0)


def test_halves_round_away_from_zero(spark):
    for new_price, expected in (("100.0005", 0.001), ("99.9995", -0.001)):
        change = numbers.percent_change("100.0000", new_price)
        assert evaluate(spark, numbers.round_half_up(change, 3)) == expected


@pytest.mark.parametrize(
    "text", ["it's", "a\\nb\\", "${env:HOME}", "50% _\n🤔", "') OR ('1"]
)
def test_quoted_literals_round_trip_special_characters(spark, text):
    assert evaluate(spark, quoted(text)) == text


def test_templates_render_nulls_and_strip_handles_unicode_whitespace(spark):
    stripped = strip_whitespace(quoted("\t\n  a b　\r"))
    assert (
        evaluate(spark, render_template("<{a}|{b}>", a=stripped, b="NULL"))
        == "<a b|None>"
    )


def test_only_a_single_json_object_is_accepted(spark):
    valid = {
        '{"a": 1}': 1,
        ' {"a": "x", "b": NaN}\n': None,
        '{"a": 1, "a": 2, "_mark": 0}': 2,
    }
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{},{"_end": 0}',
        "{'a': 1}",
        '{"a": 1,}',
        "null",
        "[{}]",
    ]
    # Synthetic injection attempts that close the JSON wrapper and open another.
    injections = [
        '],"row":[{"a": 1}',
        '{}],"row":[{},{"a": 1}',
        '{},{"_mark":""}]}',
        "{},{}",
        "",
    ]
    invalid += [*injections, *(text.replace("row", "pair") for text in injections[:2])]
    literals = ", ".join(map(quoted, [*valid, *invalid]))
    df = spark.range(1).selectExpr(f"explode(array({literals})) AS text")
    parsed = by_key(with_json_object(df, "text", "a BIGINT", "found"), "text")
    assert {text: parsed[text]["found"]["a"] for text in valid} == valid
    assert all(parsed[text]["found"] is None for text in invalid)
