"""Helpers for inspecting job results, output files and query plans, and asserting on them."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grandstand.schemas import TABLE_SCHEMAS
from tests import plain
from tests.samples import make_df


def evaluate_column_function(spark, function, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, enumerate(texts), "number int, text string")
    return [
        row[1] for row in sorted(df.select("number", function(col("text"))).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_shard_lines(directory, prefix: str) -> list[str]:
    """Read all lines from a dataset's JSONL shards without using Spark."""
    shards = sorted(Path(directory).glob(f"{prefix}-*.jsonl"))
    return [
        line.decode() for shard in shards for line in shard.read_bytes().splitlines()
    ]


def assert_shard_records(directory, prefix: str, expected: list[dict]) -> None:
    """Assert that a dataset's shards contain exactly the expected records, in any order."""
    actual = map(plain.record, read_shard_lines(directory, prefix))
    assert plain.sort_records(actual) == plain.sort_records(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or _rows_approx_equal(
            left, right
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _order(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
