"""Readers for input tables, stored in one folder as ``NAME.parquet`` files or subfolders."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.schemas import TABLE_SCHEMAS
from grandstand.sources import files

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files in size-limited micro-batches."""
    # File streams require a folder or a glob. The braces form a glob that also matches one file.
    glob = files.join(files.escape_glob(str(data_dir)), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(glob)
