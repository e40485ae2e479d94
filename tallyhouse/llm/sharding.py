"""Reshard a stored table while moving as few bytes as possible.

A shard is a list of Parquet files, and a manifest lists the shards. A minimum-cost flow determines how
many bytes move from each old shard to each new one. Each transfer is a contiguous block of rows from
the end of the source shard. Only files that lose rows are rewritten, without a shuffle; the new
manifest references the others in place, and existing files are never modified or deleted.
"""

import re
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.transfers import Transfer, plan_transfers
from tallyhouse.sources.filesystem import escape_glob_path
from tallyhouse.sources.workspace import output_folder

ROWS_PER_STEP = 1024
MAX_BROADCAST_FILES = 2_000_000
_MANIFEST_SCHEMA = "shard int, path string, rows long, size long"
_TARGET_SHARD_COL = "into_shard"


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


def document_size() -> Column:
    """Return a row's size: the UTF-8 byte length of `text` (0 if null) plus one."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class ShardedTable:
    """Documents in numbered shards. Rows are identified by file and position, so nulls and duplicates are preserved."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Load a Parquet file or unpartitioned directory with one shard per non-empty file, ordered by file name."""
        df = spark.read.parquet(path)
        if (
            spark.read.option("recursiveFileLookup", True).parquet(path).columns
            != df.columns
        ):
            raise ValueError(
                f"{path} has partition columns, which its files alone do not hold"
            )
        return cls(
            spark,
            df.schema,
            tuple(
                ShardFile(shard, *stats)
                for shard, stats in enumerate(_collect_file_stats(df))
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> "ShardedTable":
        """Load the table that `reshard` wrote to `table_dir`."""
        files = spark.read.parquet(f"{table_dir}/manifest").collect()
        schema = spark.read.parquet(f"{table_dir}/schema").schema
        return cls(spark, schema, tuple(sorted(ShardFile(*file) for file in files)))

    @property
    def sizes(self) -> list[int]:
        """The size of each shard, up to the last non-empty one."""
        sizes = [0] * (max((file.shard for file in self.files), default=-1) + 1)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Return all rows with their `shard` and `slot`, a contiguous zero-based index within the shard."""
        file_offsets, row_counts = [], defaultdict(int)
        for file in self.files:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        df = _add_row_locations(self._scan(self.files), without=("shard", "slot"))
        joined = df.join(
            self._lookup(file_offsets, "path string, shard int, first_slot long"),
            "path",
        )
        return joined.select(
            "row.*", "shard", (col("first_slot") + col("position")).alias("slot")
        )

    def reshard(
        self,
        weights: int | Sequence[float],
        out_dir: str | None = None,
        tolerance: float = 0.0,
    ) -> "ShardedTable":
        """Redistribute rows into shards with capacities proportional to `weights`, or that many equal shards if an int.

        A shard may deviate from its capacity by the fraction `tolerance`, which reduces data movement, plus
        half a row per block boundary, as rows are never split. New files are written to `out_dir`, with
        the manifest last. An interrupted run can be retried in the same directory; a completed one cannot.
        """
        weights = [1] * weights if isinstance(weights, int) else list(weights)
        if not weights or min(weights) < 0 or not sum(weights):
            raise ValueError(
                "There must be a shard with a positive share, and none with a negative one"
            )
        out_dir = output_folder(self.spark, out_dir)
        sizes = self.sizes
        total_size = sum(sizes)
        total_weight = sum(weights)
        offsets = [
            0,
            *(
                int(total_size * cum_weight // total_weight)
                for cum_weight in accumulate(weights[:-1])
            ),
            total_size,
        ]
        capacities = [end - start for start, end in zip(offsets, offsets[1:])]
        transfers = plan_transfers(
            sizes, capacities, [int(tolerance * capacity) for capacity in capacities]
        )

        blocks = self._blocks(transfers)
        new_files = (
            self._rewrite(blocks, f"{out_dir}/files-{uuid.uuid4().hex}")
            if blocks
            else []
        )
        files = sorted([file for file in self.files if file not in blocks] + new_files)
        self._scan([]).write.mode("append").parquet(f"{out_dir}/schema")
        self._table(files, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{out_dir}/manifest"
        )
        return ShardedTable(self.spark, self.schema, tuple(files))

    def _blocks(
        self, transfers: list[Transfer]
    ) -> dict[ShardFile, list[tuple[int, int]]]:
        """Map each file that loses rows to its blocks, as (starting byte offset, target shard) pairs."""
        retained_sizes = self.sizes
        starts = [[] for _ in retained_sizes]
        targets = [[] for _ in retained_sizes]
        for source, target, size in reversed(transfers):
            retained_sizes[source] -= size
            starts[source].insert(0, retained_sizes[source])
            targets[source].insert(0, target)

        blocks, offsets = {}, defaultdict(int)
        for file in self.files:
            file_start, offsets[file.shard] = (
                offsets[file.shard],
                offsets[file.shard] + file.size,
            )
            if file_start + file.size > retained_sizes[file.shard]:
                block_starts, block_targets = starts[file.shard], targets[file.shard]
                lo, hi = bisect_right(block_starts, file_start), bisect_right(
                    block_starts, file_start + file.size - 1
                )
                blocks[file] = [(0, block_targets[lo - 1] if lo else file.shard)]
                blocks[file] += [
                    (block_starts[block] - file_start, block_targets[block])
                    for block in range(lo, hi)
                ]
        return blocks

    def _rewrite(
        self, blocks: dict[ShardFile, list[tuple[int, int]]], out_dir: str
    ) -> list[ShardFile]:
        """Write the blocks to new files, partitioned by target shard."""
        df = _add_row_locations(self._scan(list(blocks)))
        start_rows = self._rows_before(
            df,
            [(file.path, offset) for file in blocks for offset, _ in blocks[file][1:]],
        )
        ranges = []
        for file, file_blocks in blocks.items():
            bounds = [
                0,
                *(start_rows[file.path, offset] for offset, _ in file_blocks[1:]),
                file.rows,
            ]
            ranges += [
                (file.path, start, end, shard)
                for (_, shard), start, end in zip(file_blocks, bounds, bounds[1:])
            ]
        target_col = _TARGET_SHARD_COL
        while target_col in map(str.lower, self.schema.names):
            target_col += "_"
        routed = df.join(
            self._lookup(
                ranges, f"path string, start long, end long, {target_col} int"
            ),
            "path",
        )
        routed = routed.where(
            (col("start") <= col("position")) & (col("position") < col("end"))
        )
        routed.select("row.*", target_col).write.partitionBy(target_col).parquet(
            out_dir
        )
        file_stats = _collect_file_stats(
            self.spark.read.schema(self.schema).parquet(out_dir)
        )
        return [
            ShardFile(int(re.search(r"(\d+)/[^/]*$", unquote(stats[0]))[1]), *stats)
            for stats in file_stats
        ]

    def _rows_before(
        self, df: DataFrame, split_points: list[tuple[str, int]]
    ) -> dict[tuple[str, int], int]:
        """For each (path, byte offset) split point, count the file's rows whose midpoint is before the offset.

        Sizes are first summed per chunk of rows (`step`), so only the chunk containing a split needs a row-level window.
        """
        df = df.select(
            "path",
            "position",
            "size",
            floor(col("position") / ROWS_PER_STEP).alias("step"),
        )
        steps = df.groupBy("path", "step").agg(F.sum("size").alias("step_size"))
        step_start = F.sum("step_size").over(
            Window.partitionBy("path").orderBy("step")
        ) - col("step_size")
        candidates = steps.withColumn("step_start", step_start).join(
            self._lookup(split_points, "path string, byte long"), "path"
        )
        rel_offset = (col("byte") - col("step_start")).alias("within")
        split_steps = candidates.where(
            (rel_offset >= 0) & (rel_offset < col("step_size"))
        ).select("path", "step", "byte", rel_offset)
        step_rows = df.join(
            self._lookup(split_steps.collect(), split_steps.schema.toDDL()),
            ["path", "step"],
        )
        midpoint = (
            F.sum("size").over(Window.partitionBy("path", "byte").orderBy("position"))
            - col("size") / 2
        )
        rows_before = F.min("position") + count_if(col("middle") < col("within"))
        counts = (
            step_rows.withColumn("middle", midpoint)
            .groupBy("path", "byte")
            .agg(rows_before)
        )
        return {(path, offset): count for path, offset, count in counts.collect()}

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob_path(unquote(file.path)) for file in files)
        )

    def _table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self.spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )

    def _lookup(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        table = self._table(rows, schema)
        return broadcast(table) if len(rows) <= MAX_BROADCAST_FILES else table


def _add_row_locations(scan: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return each record as a `row` struct with its `size`, source file `path` and `position` in that file."""
    metadata = scan.metadataColumn("_metadata")
    data_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in scan.columns
        if name.lower() not in without
    ]
    return scan.select(
        struct(*data_cols).alias("row"),
        document_size().alias("size"),
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("position"),
    )


def _collect_file_stats(scan: DataFrame) -> list[tuple[str, int, int]]:
    """Collect each file's path, row count and size. The result has no more entries than Spark's own file listing."""
    return sorted(
        map(
            tuple,
            _add_row_locations(scan)
            .groupBy("path")
            .agg(F.count("*"), F.sum("size"))
            .collect(),
        )
    )
