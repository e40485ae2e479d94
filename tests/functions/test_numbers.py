import math
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from tallyhouse.functions.numbers import (
    decimal_comma_to_point,
    read_amount,
    read_integer,
)
from tests.support.awkward import EDGE_CASE_AMOUNTS, EDGE_CASE_COUNTS
from tests.support.values import evaluate_expressions, generate_mutations

WHITE_SPACE = " \t\n\v\f\r"


def reference_parse_amount(text: str) -> tuple[Decimal | None, bool]:
    """Parse the text with Python's Decimal and return (amount, is_malformed)."""
    number = re.sub("[$, ]", "", text)
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number.strip(WHITE_SPACE), re.ASCII
    ):
        return None, number != ""
    # Decimal rejects extreme exponents, so fall back to float, which converts them to zero or infinity.
    amount = Decimal(number if 0 < abs(float(number)) < math.inf else float(number))
    if amount.copy_abs() >= Decimal("99999999999999.99995"):
        return None, True
    return amount.quantize(Decimal("0.0001"), ROUND_HALF_UP), False


def reference_parse_integer(text: str) -> tuple[int | None, bool]:
    if (
        re.fullmatch(r"[+-]?\d+", text.strip(WHITE_SPACE), re.ASCII)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text), False
    return None, text != ""


def test_read_amount_strips_formatting_and_rounds_half_away_from_zero(spark):
    expected = {
        "$1,234.50": "1234.5",
        "1 234.50": "1234.5",
        "-$5": "-5",
        "12,50": "1250",
        "1e3": "1000",
        ".5": "0.5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0e99": "0",
        "1e-99999999": "0",
        f"{'0' * 50}7.{'0' * 50}1": "7",
    }
    amounts = evaluate_expressions(
        spark, "string", expected, read_amount("value").value
    )
    assert amounts == {text: Decimal(amount) for text, amount in expected.items()}


def test_read_amount_distinguishes_blank_from_malformed(spark):
    malformed = [
        "(5)",
        "NaN",
        "\t",
        "1\t000",
        "1\xa0000",
        "1٣1",
        "5\x01",
        "1e14",
        "1e99999999",
    ]
    expected = dict.fromkeys([None, "", "$", " , "], (None, False)) | dict.fromkeys(
        malformed, (None, True)
    )
    parsed = read_amount("value")
    assert (
        evaluate_expressions(spark, "string", expected, parsed.value, parsed.malformed)
        == expected
    )


def test_any_whitespace_ignores_embedded_tabs_and_newlines(spark):
    expected = {"1\t000": 1000, "2\n99": 299, "1\xa0000": None}
    assert (
        evaluate_expressions(
            spark, "string", expected, read_amount("value", any_whitespace=True).value
        )
        == expected
    )


def test_fuzzed_amounts_match_reference_parser(spark):
    texts = generate_mutations(
        [*EDGE_CASE_AMOUNTS, "49.99", "1000"],
        "0019955..,$ \t\v\x01\x7f+-eEdf_٣",
        30_000,
    )
    parsed = read_amount("value")
    assert evaluate_expressions(
        spark, "string", texts, parsed.value, parsed.malformed
    ) == {t: reference_parse_amount(t) for t in texts}


def test_fuzzed_integers_match_reference_parser(spark):
    texts = generate_mutations(
        [*EDGE_CASE_COUNTS, "-2147483648"], "01289.,e \t\v\x01\x7f+-٣", 10_000
    )
    parsed = read_integer("value")
    assert evaluate_expressions(
        spark, "string", texts, parsed.value, parsed.malformed
    ) == {t: reference_parse_integer(t) for t in texts}


def test_decimal_comma_requires_single_comma_before_two_digits(spark):
    expected = {
        "12,50": "12.50",
        "-$ 7,25": "-7.25",
        "1,250": "1,250",
        "1,000,50": "1,000,50",
        None: None,
    }
    assert (
        evaluate_expressions(
            spark, "string", expected, decimal_comma_to_point(col("value"))
        )
        == expected
    )
