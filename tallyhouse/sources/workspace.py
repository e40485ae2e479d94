"""Manage working directories under the shared location configured in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tallyhouse.session import setting
from tallyhouse.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a unique output path under the shared directory."""
    return out_dir or f"{shared_folder(spark)}/tallyhouse-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, scope: ExitStack | None = None) -> str:
    """Create a directory for intermediate results, deleted on exit of `scope`, else `scratch_scope`, else the application."""
    path = f"{shared_folder(spark)}/tallyhouse-scratch-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create(temporary=True)
    if scope := scope or _scope.get():
        scope.callback(folder.discard)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Results needed afterwards must be written elsewhere first."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files right after each write in the block instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )
