"""Test parsing of ownership stakes from free text and exact arithmetic on them."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from firmtrace.functions.shares import compound_percent
from firmtrace.operators.edges import over_owned, with_shares
from tests.support import make_df, sort_rows, collect_sorted


def test_basis_text_is_parsed_literally_and_flagged(spark):
    cases = [
        (None, 1.0, "default"),
        ("100%", 1.0, "plain"),
        ("51 %", 0.51, "plain"),
        ("24.69", 0.2469, "plain"),
        ("51%\n", 0.51, "suspect"),
        ("50,5%", 5.05, "suspect"),
        ("50-66%", 50.66, "suspect"),
        ("-5%", 0.05, "suspect"),
        ("ca. 50%", 0.005, "suspect"),
        ("90.%", 0.9, "suspect"),
        *[(text, None, "unreadable") for text in ("", "n/a", ".", "1.2.3", "５０％")],
    ]
    edges = make_df(spark, "group_edges", [("a", "b", basis) for basis, _, _ in cases])
    assert collect_sorted(
        with_shares(edges), "basis", "fraction", "reading"
    ) == sort_rows(cases)


def exact_percent(chain):
    if None in chain:
        return None
    basis_points = math.floor(
        10_000 * math.prod(Fraction(Decimal(stake)) / 100 for stake in chain)
        + Fraction(1, 2)
    )
    return Decimal(basis_points).scaleb(-2) if basis_points < 10**18 else None


def test_compound_percent_matches_exact_product_rounded_once(spark):
    rng = random.Random(3)
    stakes = [
        "100",
        "50",
        "24.69",
        "66.67",
        "33.33",
        "505",
        "5066",
        ".50",
        "90.",
        "12.5",
        "80",
        "0.1",
    ]
    chains = [
        [],
        ["50", "24.69"],
        ["50", "24.69", "99." + "9" * 60],
        ["50", "24.69", *["12.5", "800"] * 30],
        ["0", "9" * 400],
        ["0." + "0" * 399 + "1", "1" + "0" * 402],
        ["9999999999999999.994"],
        ["9999999999999999.995"],
        ["5066"] * 8,
        ["5066"] * 40,
        ["0.005"],
        ["0", None],
        *[rng.choices(stakes, k=rng.randrange(1, 16)) for _ in range(500)],
    ]
    chains_df = make_df(spark, "id int, chain array<string>", list(enumerate(chains)))
    result = chains_df.select("id", compound_percent(col("chain")).alias("share"))
    assert collect_sorted(result) == [
        (i, exact_percent(chain)) for i, chain in enumerate(chains)
    ]


def test_over_ownership_check_uses_full_precision(spark):
    one_third = "33." + "3" * 50
    stakes = {
        "exactly whole": ["10%", "20%", "70%"],
        "carries to whole": [one_third, one_third, one_third[:-1] + "4"],
        "a hair over": [one_third, one_third[:-1] + "4", one_third[:-1] + "4"],
        "null is whole": [None, "0.0000001"],
        "unreadable is nothing": [None, "n/a", "0%"],
        "enormous": ["9" * 400],
    }
    rows = [
        (str(owner), child, basis)
        for child, bases in stakes.items()
        for owner, basis in enumerate(bases)
    ]
    result = over_owned(make_df(spark, "group_edges", rows))
    assert collect_sorted(result) == [
        ("a hair over",),
        ("enormous",),
        ("null is whole",),
    ]
