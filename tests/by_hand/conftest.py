from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOB_REGISTRY
from tests.support.compare import collect_rows
from tests.support.tables import write_data_folder


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return selected columns as sorted rows, with dates as strings and numbers rounded to 4 places."""

    def normalize(value):
        if isinstance(value, date):
            return str(value).removesuffix("+00:00").removesuffix(" 00:00:00")
        return round(float(value), 4) if isinstance(value, float | Decimal) else value

    def run_job(
        job: str, columns: str, export: list[dict], updates: list[dict] = ()
    ) -> list[tuple]:
        data_dir = write_data_folder(
            tmp_path / job, sales_export=export, export_updates=list(updates)
        )
        rows = [
            tuple(map(normalize, r))
            for r in collect_rows(JOB_REGISTRY[job](spark, data_dir), *columns.split())
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job
