"""Exact half-away-from-zero rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.rounding import exact_round

CASES = st.lists(
    st.tuples(
        st.integers(min_value=-10**15, max_value=10**15),
        st.integers(min_value=-10**9, max_value=10**9).filter(lambda d: d != 0),
    ),
    min_size=1,
    max_size=40,
)


def _expected(n_cents: int, d: int, places: int, multiplier: int) -> float:
    value = Decimal(n_cents) / Decimal(100) * multiplier / Decimal(d)
    exact = (Decimal(n_cents) * multiplier) / (Decimal(100) * Decimal(d))
    step = Decimal(1).scaleb(-places)
    # Half away from zero on the exact quotient (the decimal context is wide enough).
    return float(exact.quantize(step, rounding=ROUND_HALF_UP)) if value is not None else None


@settings(max_examples=15, deadline=None)
@given(CASES, st.sampled_from([0, 1, 2]), st.sampled_from([1, 100]))
def test_money_ratios_round_exactly(spark, cases, places, multiplier):
    df = spark.createDataFrame([(Decimal(n) / 100, d) for n, d in cases], "n decimal(28,2), d long")
    got = df.select(exact_round(F.col("n"), F.col("d"), places, num_scale=2, multiplier=multiplier)).collect()
    expected = [_expected(n, d, places, multiplier) for n, d in cases]
    assert [r[0] for r in got] == expected


def test_half_cases_and_zero_denominator(spark):
    # 1.005 and 2.675 are halves that a double cannot hold; -0.125 rounds away from zero.
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("1.005"), 1), (Decimal("2.675"), 1), (Decimal("-0.25"), 2), (Decimal("1"), 0)],
        "n decimal(18,3), d long",
    )
    got = [r[0] for r in df.select(exact_round(F.col("n"), F.col("d"), 2, num_scale=3)).collect()]
    assert got == [1.01, 1.01, 2.68, -0.13, None]
