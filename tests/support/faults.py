"""Inject a fault at a chosen write to simulate a node failure."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopping_at(path_part: str, write_no: int = 1) -> Iterator[None]:
    """Fail the nth Parquet write to a path containing `path_part` and assert that the block raises.

    The failed write leaves its data files but no _SUCCESS marker.
    """
    original_write = DataFrameWriter.parquet
    match_counter = itertools.count(1)

    def write_with_fault(writer, path):
        if path_part in path and next(match_counter) == write_no:
            original_write(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ),
                path,
            )
            raise OSError("stopped by the test")
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_with_fault), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
