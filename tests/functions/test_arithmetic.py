"""Tests for exact division and rounding."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from auditlens.functions.arithmetic import ceil_divide, floor_divide, rounded_ratio
from tests.builders import make_df, collect_sorted_rows


def test_integer_division_is_exact_across_int64_range(spark):
    numbers = [-(2**63), -11, -10, -1, 0, 1, 10, 11, 2**63 - 1]
    n = F.col("n")
    result_df = make_df(spark, zip(numbers), "n long").withColumns(
        {"down": floor_divide(n, 10), "up": ceil_divide(n, 10)}
    )
    assert collect_sorted_rows(result_df) == [
        (number, number // 10, -(-number // 10)) for number in numbers
    ]


def test_rounded_ratio_rounds_exact_quotient_half_up(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(250)
        for denominator in (0, 3, 8, 200)
    ]
    result_df = make_df(spark, pairs, "a long, b long").withColumn(
        "ratio", rounded_ratio(F.col("a"), F.col("b"))
    )
    for numerator, denominator, ratio in collect_sorted_rows(result_df):
        assert ratio == (
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
            if denominator
            else None
        )
