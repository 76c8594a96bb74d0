"""Parse ownership stakes from free text and multiply them without rounding errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    exists,
    exp,
    forall,
    get,
    length,
    lit,
    ln,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rint,
    sequence,
    size,
    split_part,
    struct,
    when,
)

from firmtrace.functions.evaluation import let
from firmtrace.sources.schemas import PERCENT

# Parsing rules: a null basis means full ownership, and everything except digits and dots is stripped.
FULL_OWNERSHIP_PERCENT = "100"
IGNORED_CHARACTERS = "[^0-9.]"

_NUMBER = r"\A([0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_PLAIN_BASIS = r"\A[0-9]++(\.[0-9]++)? ?%?\z"

# A floating-point product is used only if its relative distance from a rounding tie exceeds this tolerance.
_ROUNDING_TIE_TOLERANCE = 1e-9
# A product whose logarithm exceeds this is guaranteed to overflow PERCENT.
_OVERFLOW_LOG = math.log(1e15)


def extract_percent_text(basis: Column | str) -> Column:
    """Extract the percentage in a basis as an exact decimal string, or null if there is no single number.

    The value is not interpreted or capped, so '50,5%' parses as 505 and 'ca. 50%' as .50.
    ``basis_parse_status`` flags such input.
    """
    digits = regexp_replace(
        coalesce(basis, lit(FULL_OWNERSHIP_PERCENT)), IGNORED_CHARACTERS, ""
    )
    return when(digits.rlike(_NUMBER), digits)


def fraction(basis: Column | str) -> Column:
    """Return the stake in a basis as a double, where 1 is full ownership."""
    return concat(extract_percent_text(basis), lit("e-2")).cast("double")


def basis_parse_status(basis: Column) -> Column:
    """Classify how reliably ``fraction`` parses a basis: 'default', 'unreadable', 'plain' or 'suspect'."""
    return (
        when(basis.isNull(), "default")
        .when(extract_percent_text(basis).isNull(), "unreadable")
        .when(basis.rlike(_PLAIN_BASIS), "plain")
        .otherwise("suspect")
    )


def fractional_digits(number: Column) -> Column:
    """Return the digits after the decimal point of a numeric string, or '' if there are none."""
    return split_part(number, lit("."), lit(2))


def compound_percent(percents: Column) -> Column:
    """Compute the effective ownership percentage for a chain of stakes from ``extract_percent_text``.

    The result is the exact product, rounded once, half up, to two decimal places, or null if a stake is
    unknown or the result overflows. Spark decimals are limited to 38 digits, which a dozen stakes exceed.
    The product is therefore estimated in floating point, falling back to exact long multiplication only
    when the estimate is too close to a rounding tie.
    """

    def round_product(log_product: Column) -> Column:
        hundredths = exp(log_product) * 10_000
        is_finite = log_product < math.inf
        is_safe_to_round = (
            F.abs(hundredths % 1 - 0.5) > hundredths * _ROUNDING_TIE_TOLERANCE
        )
        return (
            when(is_finite & (log_product > _OVERFLOW_LOG), lit(None))
            .when(
                is_finite & is_safe_to_round, (rint(hundredths) / 100).try_cast(PERCENT)
            )
            .when(
                exists(percents, lambda stake: ~stake.rlike("[1-9]")),
                lit(0).cast(PERCENT),
            )
            .otherwise(_exact_compound_percent(percents))
        )

    log_product = aggregate(
        percents, lit(0.0), lambda acc, stake: acc + ln(stake.cast("double") / 100)
    )
    return when(
        forall(percents, lambda stake: stake.isNotNull()),
        let(log_product, round_product),
    )


def _exact_compound_percent(percents: Column) -> Column:
    partial_stakes = F.filter(percents, lambda stake: stake != FULL_OWNERSHIP_PERCENT)
    scale = aggregate(
        partial_stakes,
        lit(0),
        lambda acc, stake: acc + 2 + length(fractional_digits(stake)),
    )
    # Start from 100.000: three decimal places are enough to round half up to two.
    product = aggregate(
        partial_stakes,
        _to_digit_array(lit("100.000")),
        lambda acc, stake: let(
            _to_digit_array(stake), lambda factor: _multiply_digit_arrays(acc, factor)
        ),
    )

    def to_decimal(digits: Column) -> Column:
        thousandths = reverse(F.slice(digits, scale + 1, size(digits))).cast(
            "array<string>"
        )
        return concat(lit("0"), array_join(thousandths, ""), lit("e-3")).try_cast(
            PERCENT
        )

    return let(product, to_decimal)


def _to_digit_array(number: Column) -> Column:
    """Split a decimal string into an array of digits, least significant first."""
    return reverse(regexp_extract_all(number, lit("[0-9]"), 0)).cast("array<int>")


def _multiply_digit_arrays(left: Column, right: Column) -> Column:
    """Multiply two arrays from ``_to_digit_array`` using long multiplication."""

    def append_digit(state: Column, position: Column) -> Column:
        column_sum = aggregate(
            sequence(lit(0), size(right) - 1),
            state["carry"],
            lambda acc, index: acc
            + coalesce(get(left, position - index), lit(0)) * get(right, index),
        )
        return let(
            column_sum,
            lambda total: build_state(
                array_append(state["digits"], total % 10), total / 10
            ),
        )

    def build_state(digits: Column, carry: Column) -> Column:
        return struct(digits.alias("digits"), carry.cast("int").alias("carry"))

    positions = sequence(lit(0), size(left) + size(right) - 1)
    return aggregate(
        positions, build_state(array().cast("array<int>"), lit(0)), append_digit
    )["digits"]
