"""Synthetic edge-case documents and vectors, with reference implementations and assertions."""

import random
import re
import zlib
from importlib import resources

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.samples import make_df

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "  padded  Three\twords \n",
        "12 !?",
    ],
    *[
        "ÉCOLE École\xa0école\x85x\x1cy",
        "𝔘𝔫𝔦 😀 漢字 é́ İ",
        "nul\x00inside",
        "x" * 5000,
        "a a a a a",
    ],
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "result",
    "origin",
    "draw",
    "identity",
    "node",
    "count",
    "_salt",
    "a.b`c",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def prose(rng: random.Random, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def embeddings(spark, rows) -> DataFrame:
    """Build an embeddings DataFrame from (ID, vector) pairs."""
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return make_df(spark, records, "vec_id long, embedding array<double>")


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with internal columns and ``output_cols``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*INTERNAL_COLUMN_NAMES, *output_cols]),
    )


def assert_colliding_columns_preserved(rows) -> None:
    """Assert that the non-output columns added by ``with_colliding_columns`` are unchanged."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result matches a reference query over ``documents`` on the query's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    connection.create_function(
        "crc32", lambda t: zlib.crc32(t.encode()), ["VARCHAR"], "BIGINT"
    )
    expected = connection.sql(
        (resources.files("grandstand.llm") / f"sql/{query_name}.sql").read_text()
    )
    assert_same_rows(result.select(*expected.columns).collect(), expected.fetchall())


def assert_no_python_udfs(plan: str) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow UDFs."""
    assert not re.search("EvalPython|InPandas|InArrow", plan)
