from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext
from itertools import product

from pyspark.sql.functions import col

from tallyhouse.functions.money import (
    growth_pct,
    ratio,
    rounded_share,
    share_remainder,
    truncated_share,
)
from tests.support.compare import collect_rows
from tests.support.tables import table

UNIT = Decimal("0.0001")


def test_shares_are_rounded_once_with_exact_remainder(spark):
    amounts = map(
        Decimal,
        [
            "0",
            "0.0001",
            "-0.0001",
            "100",
            "-100",
            "1.2490",
            "0.0003",
            "99999999999999999999.9999",
        ],
    )
    cases = table(
        spark,
        "amount decimal(30,4), parts long",
        list(product(amounts, [1, 2, 3, 7, 25_000, 10**12])),
    )
    shares = [
        func(col("amount"), col("parts"))
        for func in (truncated_share, rounded_share, share_remainder)
    ]
    with localcontext() as context:
        context.prec = 60
        for amount, parts, truncated, rounded, remainder in cases.select(
            "*", *shares
        ).collect():
            assert truncated == (amount / parts).quantize(UNIT, ROUND_DOWN)
            assert rounded == (amount / parts).quantize(UNIT, ROUND_HALF_UP)
            assert truncated * parts + remainder == amount


def test_equivalent_fractions_have_equal_ratios(spark):
    cases = table(
        spark,
        "amount decimal(30,4), sales long",
        [(Decimal("0.3"), 3), (Decimal("0.1"), 1), (UNIT, 0)],
    )
    assert collect_rows(cases.select(ratio("amount", "sales"))) == [
        (0.1,),
        (0.1,),
        (None,),
    ]


def test_growth_pct_uses_signed_base_and_is_null_for_zero_or_null_base(spark):
    cases = table(
        spark, "now long, base long", [(150, 100), (50, -100), (5, 0), (5, None)]
    )
    assert collect_rows(cases.select(growth_pct(col("now"), col("base")))) == [
        (50,),
        (-150,),
        (None,),
        (None,),
    ]
