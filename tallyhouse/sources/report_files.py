"""Write reports as CSV for spreadsheets and other tools, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_extract, struct
from pyspark.sql.types import StructType

from tallyhouse.sources.storage import require_replaceable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite the directory `path` with `df` as UTF-8 CSV.

    Nulls become empty fields, quotes are doubled and whitespace is preserved. Large outputs are split
    into numbered part files, each with a header; any sort order is preserved across them.
    """
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, sep=sep)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `export_csv`. Sort by the added `file_order` column to restore the original row order."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # In multiLine mode a single task reads each file sequentially, so the IDs follow record order.
    part_number = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    sort_key = struct(
        part_number.alias("part"),
        "_metadata.file_name",
        monotonically_increasing_id().alias("id"),
    )
    return reader.csv(path).withColumn("file_order", sort_key)
