"""A versioned Parquet table with one row per key and upsert support."""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tallyhouse.functions.expressions import isolate_codegen
from tallyhouse.operators.reuse import filter_without_pushdown
from tallyhouse.sources.buckets import bucket_count, read_buckets, write_buckets
from tallyhouse.sources.filesystem import SUCCESS_MARKER_OPTIONS, Folder

CombineFn = Callable[[Column, Column], Column]

CREATED = "created_in"
CHANGED = "changed_in"
PREVIOUS = "previous"
MAX_PUSHDOWN_KEYS = 1000
MAX_OVERLAY_SHARE = 0.25
_SNAPSHOT = "snapshot"
_OVERLAY = "overlay"
_CHANGES = "changes"
_PART_NAME = re.compile(rf"(\d+)-({_SNAPSHOT}|{_OVERLAY}|{_CHANGES})-(\d+)-\w+")


class _Part(NamedTuple):
    version: int
    kind: str
    buckets: int
    path: str


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the latest snapshot, followed by any overlay and change sets that apply on top of it."""
    active_parts = []
    for part in parts:
        active_parts = [
            *{_SNAPSHOT: [], _OVERLAY: active_parts[:1], _CHANGES: active_parts}[
                part.kind
            ],
            part,
        ]
    return active_parts


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus versioned change sets, each in its own directory.

    Upserts write only changed rows. Reads merge them with the snapshot, which is bucketed by key
    and therefore never shuffled. A directory becomes visible once it has a `_SUCCESS` marker, so after
    a failure readers see either the old or the new version. Concurrent writers are not supported.

    Every `max_change_sets` upserts are compacted into one overlay, or into a new snapshot once they
    exceed a quarter of its size. The first version and the last `kept_versions` are retained. Expired
    directories are deleted if this instance wrote them; `superseded` lists those from earlier runs.

    `derive` can add computed columns to rows before `replace` and `upsert` write them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_change_sets: int = 24,
        kept_versions: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.derive = derive
        self.max_change_sets = max_change_sets
        self.kept_versions = kept_versions
        self._written: dict[str, Folder] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or `None` before the first write."""
        return max((part.version for part in self._parts()), default=None)

    def read(self, version: int | None = None, stamps: bool = False) -> DataFrame:
        """Read the table, optionally as of `version`. `stamps` adds the `created_in` and `changed_in` version columns."""
        snapshot, *change_sets = self._live_parts(version)
        df = self._load(snapshot)
        if change_sets:
            changed_df = self._newest([*map(self._load, change_sets)])
            df = self._join(df, changed_df, "left_anti", snapshot.buckets).unionByName(
                changed_df
            )
        return df if stamps else df.drop(CREATED, CHANGED)

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key is not in `keys`."""
        snapshot, *change_sets = self._live_parts()
        change_dfs = (
            [self._newest([*map(self._load, change_sets)])] if change_sets else []
        )
        excluded_keys_df = reduce(
            DataFrame.unionByName, [df.select(*self.key) for df in (keys, *change_dfs)]
        )
        remaining_dfs = [
            self._join(
                self._load(snapshot), excluded_keys_df, "left_anti", snapshot.buckets
            )
        ]
        remaining_dfs += [self._join(df, keys, "left_anti") for df in change_dfs]
        return reduce(DataFrame.unionByName, remaining_dfs).drop(CREATED, CHANGED)

    def lookup(
        self, keys: DataFrame, version: int | None = None, stamps: bool = False
    ) -> DataFrame:
        """Like `read`, but return only rows matching `keys`, which may contain duplicates.

        Small key sets are pushed down to the scan to prune buckets and skip Parquet pages.
        """
        key_values = keys.select(self.key[0]).limit(MAX_PUSHDOWN_KEYS + 1).toArrow()[0]
        key_filter = (
            col(self.key[0]).isin(key_values.unique().to_pylist())
            if len(key_values) <= MAX_PUSHDOWN_KEYS
            else lit(True)
        )
        active_parts = self._live_parts(version)
        snapshot_df, *change_dfs = (
            self._load(part).filter(key_filter) for part in active_parts
        )
        matched_dfs = [
            self._join(snapshot_df, keys, "left_semi", active_parts[0].buckets)
        ]
        if change_dfs:
            matched_dfs.append(
                self._join(reduce(DataFrame.unionByName, change_dfs), keys, "left_semi")
            )
        latest_df = self._newest(matched_dfs)
        return latest_df if stamps else latest_df.drop(CREATED, CHANGED)

    def changes(self, after: int) -> DataFrame:
        """Return the rows upserted since version `after`, each with the row it replaced in `previous`."""
        change_sets = [
            part
            for part in self._parts()
            if part.kind == _CHANGES and part.version > after
        ]
        if not change_sets or len(change_sets) < change_sets[-1].version - after:
            raise LookupError(
                f"{self.path} does not have the upserts after version {after}"
            )
        return self.spark.read.parquet(*[part.path for part in change_sets]).drop(
            CREATED, CHANGED
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with `df`, committing as `version` (by default the next one)."""
        version = self._next_version(version)
        versioned_df = df.withColumns({CREATED: lit(version), CHANGED: lit(version)})
        self._write(self.derive(versioned_df), version, _SNAPSHOT)

    def upsert(
        self,
        df: DataFrame,
        combine: CombineFn | None = None,
        keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert rows with new keys and update existing ones. Keys in `df` must be unique and non-null.

        `combine(existing, incoming)` merges two rows passed as structs; by default the incoming row is
        used. Pass the keys of `df` as `keys` if they are cheaper to compute than the full rows.
        """
        if self.version is None:
            self.replace(df, version)
            return
        version = self._next_version(version)
        row_struct = struct(*df.columns)
        matched_df = self.lookup(df if keys is None else keys, stamps=True)
        existing_df = matched_df.select(*self.key, row_struct.alias(PREVIOUS), CREATED)
        joined_df = df.select(*self.key, row_struct.alias("incoming")).join(
            existing_df, self.key, "left"
        )
        existing = col(PREVIOUS)
        incoming = col("incoming")
        merged = (
            when(existing.isNull(), incoming).otherwise(combine(existing, incoming))
            if combine
            else incoming
        )
        changed_df = filter_without_pushdown(
            joined_df.withColumn("kept", isolate_codegen(merged)),
            ~col("kept").eqNullSafe(existing),
        )
        version_columns = coalesce(CREATED, lit(version)).alias(CREATED), lit(
            version
        ).alias(CHANGED)
        self._write(
            self.derive(changed_df.select("kept.*", *version_columns, PREVIOUS)),
            version,
            _CHANGES,
        )

        snapshot, *change_sets = self._live_parts()
        if len(change_sets) >= self.max_change_sets:
            snapshot_size, *change_sizes = (
                Folder(self.spark, part.path).size()
                for part in (snapshot, *change_sets)
            )
            if sum(change_sizes) > MAX_OVERLAY_SHARE * snapshot_size:
                self._write(self.read(stamps=True), version, _SNAPSHOT)
            else:
                self._write(
                    self._newest([*map(self._load, change_sets)]), version, _OVERLAY
                )

    def superseded(self) -> list[str]:
        """List the directories not needed to read the first version or the last `kept_versions`."""
        first_part, *later_parts = self._parts()
        expired_parts = [
            part
            for part in later_parts
            if part.version <= later_parts[-1].version - self.kept_versions
        ]
        required_parts = _get_active_parts([first_part, *expired_parts])
        return [part.path for part in expired_parts if part not in required_parts]

    def _join(
        self, df: DataFrame, keys: DataFrame, how: str, num_buckets: int = 0
    ) -> DataFrame:
        """Join `df` to the distinct keys, repartitioned to match its buckets. More partitions would shuffle `df`."""
        keys = keys.select(*self.key).distinct()
        if num_buckets:
            keys = keys.repartition(num_buckets, *self.key)
        return df.join(keys.hint("shuffle_hash"), self.key, how).select(df.columns)

    def _newest(self, dfs: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key. Keys must be unique within each input DataFrame."""
        if len(dfs) == 1:
            return dfs[0]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(CHANGED))
        )
        return (
            reduce(DataFrame.unionByName, dfs)
            .withColumn("_age", row_number)
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _parts(self) -> list[_Part]:
        matches = map(
            _PART_NAME.fullmatch, Folder(self.spark, self.path).complete_children()
        )
        return sorted(
            _Part(int(match[1]), match[2], int(match[3]), f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def _live_parts(self, version: int | None = None) -> list[_Part]:
        parts = self._parts()
        active_parts = _get_active_parts(
            [part for part in parts if version is None or part.version <= version]
        )
        if not active_parts or (
            version is not None
            and parts[0].version < version < parts[-1].version - self.kept_versions
        ):
            raise FileNotFoundError(
                f"{self.path} holds no table, or no longer that version"
            )
        return active_parts

    def _next_version(self, requested_version: int | None) -> int:
        current_version = self.version
        min_version = 0 if current_version is None else current_version + 1
        if requested_version is not None and requested_version < min_version:
            raise ValueError(f"{self.path} is already at version {current_version}")
        return min_version if requested_version is None else requested_version

    def _load(self, part: _Part) -> DataFrame:
        if part.buckets:
            return read_buckets(self.spark, part.path, self.key, part.buckets)
        return self.spark.read.parquet(part.path).drop(PREVIOUS)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        num_buckets = bucket_count(df) if kind == _SNAPSHOT else 0
        path = f"{self.path}/{version:08}-{kind}-{num_buckets}-{uuid.uuid4().hex[:8]}"
        folder = Folder(self.spark, path)
        folder.create()
        if num_buckets:
            write_buckets(df, path, self.key, num_buckets)
        else:
            df.sortWithinPartitions(*self.key).write.mode("append").options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        self._written[path] = folder
        for expired_path in self._written.keys() & set(self.superseded()):
            self._written.pop(expired_path).discard()
