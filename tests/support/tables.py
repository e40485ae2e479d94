"""Build small input tables. All names, ids and amounts used in the tests are synthetic."""

import csv
import io
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schema

SCHEMAS = {
    "sales_export": schema.RAW_SCHEMA,
    "export_updates": schema.UPDATES_SCHEMA,
    "export_files": schema.FILES_SCHEMA,
    "accepted_labels": schema.ACCEPTED_LABELS_SCHEMA,
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sale(reference_id: str | None, **cells: str | None) -> dict:
    """Build a raw sales row. Omitted columns become null when loaded into a table."""
    return {"reference_id": reference_id, **cells}


def update(
    delivery_id: int,
    line_no: int,
    sent_at: str,
    reference_id: str | None,
    **cells: str | None,
) -> dict:
    return {
        "delivery_id": delivery_id,
        "line_no": line_no,
        "sent_at": parse_utc_timestamp(sent_at),
        **sale(reference_id, **cells),
    }


def make_file_record(file_id: int, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "landed_at": parse_utc_timestamp("2024-01-01"),
        "content": content,
    }


def to_csv_text(
    rows: list[dict],
    headers: list[str] | None = None,
    delimiter: str = ";",
    line_end: str = "\n",
) -> str:
    """Serialize raw rows in the export format using the standard library CSV writer."""
    headers = headers or list(schema.CSV_HEADERS)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, delimiter=delimiter, lineterminator=line_end)
    writer.writerow(headers)
    writer.writerows(
        [row.get(schema.CSV_HEADERS.get(header)) for header in headers] for row in rows
    )
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def table(spark: SparkSession, ddl_schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given DDL schema."""
    spark_schema = spark.createDataFrame([], ddl_schema).schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all four input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
