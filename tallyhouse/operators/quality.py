"""Declarative data quality checks and column profiling helpers.

Each `check_*` function returns the violations; an empty result means the check passed. The `Check`
classes define the same rules for use in a `run_checks` suite.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, when


class QualityCheckError(Exception):
    """Raised when a suite has failing checks. `failures` holds their report rows."""

    def __init__(self, failures: Sequence):
        self.failures = failures
        super().__init__(
            "; ".join(
                f"{row.check_name}({row.column_name}): {row.failures}"
                for row in failures
            )
        )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks on a single column."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken())


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that values are within the bounds, which are inclusive unless `strict` is set. Nulls pass."""

    name = "between"
    lo: Any = None
    hi: Any = None
    strict: bool = False

    def __post_init__(self):
        if self.lo is None and self.hi is None:
            raise ValueError(f"A range check on {self.column} needs at least one bound")

    def broken(self) -> Column:
        value = F.col(self.column)
        lo = lit(self.lo)
        hi = lit(self.hi)
        return (
            (value <= lo) | (value >= hi)
            if self.strict
            else (value < lo) | (value > hi)
        )


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column contains only the listed values. Nulls pass."""

    name = "accepted_values"
    values: Collection

    def broken(self) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.values)


class Unique(Check):
    """Check that non-null values are unique. Each distinct duplicated value counts as one failure."""

    name = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        counts_df = (
            df.filter(F.col(self.column).isNotNull()).groupBy(self.column).count()
        )
        return counts_df.filter(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Return the rows where `col` is null."""
    return NotNull(col).violations(df)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Return the duplicated non-null values with their `count`."""
    return Unique(col).violations(df)


def check_between(
    df: DataFrame, col: str, lo: Any = None, hi: Any = None, strict: bool = False
) -> DataFrame:
    """Return the rows where `col` is out of range."""
    return Between(col, lo, hi, strict).violations(df)


def check_accepted_values(df: DataFrame, col: str, values: Collection) -> DataFrame:
    """Return the rows where `col` is non-null and not in `values`."""
    return AcceptedValues(col, values).violations(df)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the suite and return one row per check with `check_name`, `column_name`, `failures` and `passed`.

    All row-level checks share a single table scan.
    """
    if not checks:
        raise ValueError("A suite needs at least one check")

    def build_result(check: Check, failure_count: Column) -> Column:
        name_fields = lit(check.name).alias("check_name"), lit(check.column).alias(
            "column_name"
        )
        return struct(*name_fields, failure_count.alias("failures"))

    row_check_results = [
        build_result(check, count_if(check.broken()))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    scans = [(df, row_check_results)] if row_check_results else []
    scans += [
        (check.violations(df), [build_result(check, count("*"))])
        for check in checks
        if not isinstance(check, RowCheck)
    ]
    reports = [
        source_df.agg(array(*results).alias("all")).select(inline("all"))
        for source_df, results in scans
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("failures") == 0
    )


def suite_passed(report_df: DataFrame) -> bool:
    """Return whether every check in a `run_checks` report passed."""
    return report_df.filter(~F.col("passed")).isEmpty()


def require_passed(report_df: DataFrame) -> DataFrame:
    """Return the `run_checks` report if every check passed; raise `QualityCheckError` otherwise."""
    failures = report_df.filter(~F.col("passed")).collect()
    if failures:
        raise QualityCheckError(failures)
    return report_df


def compute_parse_coverage(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Return one row with `total_rows` and the non-null count of `col` as `output_col` (null if `df` is empty)."""
    return df.agg(
        count("*").alias("total_rows"),
        when(count("*") > 0, count(col)).alias(output_col),
    )


def sample_distinct(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Return the first `n` distinct non-empty values of a string column, in code point order."""
    return df.filter(F.col(col) != "").select(col).distinct().orderBy(col).limit(n)
