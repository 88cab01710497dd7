"""Deterministic arithmetic whose results do not depend on partitioning.

Alerts depend on rounded values: a z-score of 2.505 triggers one, but 2.504 does not. Sums and
divisions therefore use decimals, and only the rounded result is cast to double.
"""

from decimal import Decimal


def decimal_literal(number: float) -> str:
    """Build a decimal literal from the string representation of ``number``."""
    return f"{Decimal(str(number)):f}BD"


def finite(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def round_half_up(value: str, scale: int) -> str:
    """Round to ``scale`` decimal places, with ties away from zero, and cast to double."""
    return f"CAST(round({value}, {scale}) AS DOUBLE)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two integers as decimals, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DECIMAL(22, 0)), CAST({denominator} AS DECIMAL(19, 0)))"


def percent_change(old_price: str, new_price: str) -> str:
    """Return the percent change between two prices, or null if ``old_price`` is 0."""
    return f"try_divide(({new_price} - {old_price}) * 100, {old_price})"


def split_bigint(value: str) -> tuple[str, str]:
    """Split a BIGINT into its upper and lower 32 bits as decimals (``upper * 2**32 + lower``)."""
    parts = f"shiftright({value}, 32)", f"({value}) & {2**32 - 1}"
    return tuple(f"CAST({part} AS DECIMAL(10, 0))" for part in parts)


def moment_aggregates(value: str) -> list[str]:
    """Aggregate any BIGINT into ``n``, ``total``, ``upper_squares`` and ``lower_squares``.

    The aggregates are exact, so partial results can be added, stored and subtracted in any order.
    Summing two large squares would overflow a decimal, so the value is multiplied by each part
    from ``split_bigint`` separately.
    """
    decimal_value, (upper, lower) = f"CAST({value} AS DECIMAL(19, 0))", split_bigint(
        value
    )
    return [
        f"count({value}) AS n",
        f"sum({decimal_value}) AS total",
        f"sum({decimal_value} * {upper}) AS upper_squares",
        f"sum({decimal_value} * {lower}) AS lower_squares",
    ]


def mean(n: str = "n", total: str = "total") -> str:
    """Return the decimal mean from ``moment_aggregates``, or null if there are no values."""
    return f"try_divide(CAST({total} AS DECIMAL(24, 0)), {n})"


def sample_stddev(prefix: str = "") -> str:
    """Return the sample standard deviation from ``moment_aggregates``, or null if ``n < 2``.

    The sum of squares is centered on the integer part of the mean using exact arithmetic, which
    avoids the catastrophic cancellation and overflow of the naive formula. Use ``prefix`` to
    qualify the aggregates if they are nested in a struct.
    """
    n, total = f"{prefix}n", f"{prefix}total"
    remainder = f"({total} % {n})"
    upper, lower = (
        f"({prefix}{name}_squares - {part} * ({total} + {remainder}))"
        for name, part in zip(
            ("upper", "lower"), split_bigint(f"{total} DIV {n}"), strict=True
        )
    )
    centered_squares = f"""IF(abs({upper}) < 1e27, double({upper} * {2**32}BD + {lower}),
        double({upper}) * {2**32} + double({lower}))"""
    variance = (
        f"({n} * {centered_squares} - pow({remainder}, 2)) / (double({n}) * ({n} - 1))"
    )
    return f"CASE WHEN {n} > 1 THEN sqrt({variance}) END"
