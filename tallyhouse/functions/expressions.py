"""Building blocks shared by the other column expressions."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    least,
    lit,
    raise_error,
    struct,
    when,
)

OnError = Literal["raise", "null"]


def case_when(branches: Iterable[tuple[Column, Any]]) -> Column:
    """The value of the first `(condition, value)` branch that applies; null if none does."""
    (condition, value), *others = branches
    result = when(condition, value)
    for condition, value in others:
        result = result.when(condition, value)
    return result


def build_struct(**fields: Column) -> Column:
    """A struct with the given fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def weighted_mode(value: Column, rows: Column) -> Column:
    """Aggregate over values with their numbers of rows: the non-null one with the most, the smallest on a tie."""
    return F.min(when(value.isNotNull(), build_struct(rarity=-rows, value=value)))[
        "value"
    ]


def isolate_codegen(value: Column) -> Column:
    """The same value, compiled into a JVM method of its own.

    Whole-stage code generation puts a projection into one method, and the JVM only interprets
    methods above 8,000 bytes, which makes staging three times slower. An expression that occurs
    twice is evaluated once, in a separate method, so the projection stays small.
    """
    return least(value, value)


@dataclass(frozen=True, eq=False)
class ParsedColumn:
    """A text column read as a typed value.

    `parsed` is null where the text gives no value, and `expected` tells whether the text claims to
    hold one. Only then is a null malformed; otherwise the cell is blank or none of the reader's business.
    """

    column: str
    parsed: Column
    expected: Column

    @cached_property
    def value(self) -> Column:
        """The value, or null."""
        return isolate_codegen(self.parsed)

    @property
    def malformed(self) -> Column:
        """Whether the text should have given a value and did not; never null."""
        return self.value.isNull() & self.expected.eqNullSafe(True)

    def typed(self, on_error: OnError) -> Column:
        """The value; malformed text fails the job (`"raise"`) or becomes null (`"null"`)."""
        if on_error == "null":
            return self.value
        if on_error != "raise":
            raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
        message = concat(lit(f"Malformed value in {self.column}: "), col(self.column))
        return isolate_codegen(
            coalesce(self.parsed, when(self.expected, raise_error(message)))
        )
