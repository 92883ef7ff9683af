"""Shared storage for intermediate tables and for output that has no explicit path."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grandstand.session import preferring
from grandstand.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SCRATCH: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)

# Keeping a writer open for each of a task's few buckets avoids sorting its rows by bucket.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class BucketSpec(NamedTuple):
    """A table's bucketing column and number of buckets."""

    key: str
    number: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session that names none gets a temporary folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="grandstand-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def materialize(df: DataFrame, exit_stack: ExitStack | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss.

    The data stays in the checkpoint directory until ``exit_stack`` closes. By default, it stays
    until the enclosing ``scratch`` block ends or, without one, the application exits. Unlike a
    checkpoint, a Parquet table gives the optimizer an accurate size and supports column pruning.
    """
    return save(df, _table_path(df.sparkSession, exit_stack))


def materialize_in_buckets(
    df: DataFrame, exit_stack: ExitStack | None, buckets: BucketSpec
) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins and aggregations by key avoid a shuffle.

    A task writes one file per bucket that it has rows for, so it should hold few keys. Spark reads
    bucketing metadata only from the catalog, so the table stays registered until it is written.
    """
    spark = df.sparkSession
    name = f"grandstand_{uuid.uuid4().hex}"
    # Treat the path literally, even if it contains glob characters.
    options = {"path": _table_path(spark, exit_stack), "__globPaths__": "false"}
    # Create an empty table and then insert, since Spark cleans up shuffle files only for inserts.
    df.limit(0).write.bucketBy(buckets.number, buckets.key).saveAsTable(
        name, "parquet", **options
    )
    try:
        with preferring(spark, _CONCURRENT_WRITER_SETTINGS):
            df.write.insertInto(name)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def scratch() -> Iterator[None]:
    """Delete the tables materialized within this context when it exits."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_SCRATCH.reset, _SCRATCH.set(exit_stack))
        yield


def _table_path(spark: SparkSession, exit_stack: ExitStack | None) -> str:
    folder = files.Folder(spark, get_checkpoint_dir(spark))
    exit_stack = exit_stack or _SCRATCH.get()
    name = (
        exit_stack.enter_context(folder.temporary())
        if exit_stack
        else folder.until_exit()
    )
    return files.join(folder / name, "rows")
