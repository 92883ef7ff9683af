"""Read input tables stored as ``NAME.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.sources import files


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )
