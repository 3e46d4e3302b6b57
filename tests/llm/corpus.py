"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crashlake.session import create_small_dataframe
from tests.support.compare import assert_same_rows

# Column names that the operators use internally.
COLLIDING_NAMES = """
    row_key _row_key size score label digest salt count seed position shard start target document owner words node
    component spans lines lot
""".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def changed(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ids, texts and extra string columns, plus columns that test for name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    return create_small_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys([*COLLIDING_NAMES, "odd.name"], lit("mine"))
    )


def make_labelled_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of document ids and labels."""
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{Path(data_dir, 'documents.parquet')}')"
        )
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result.collect(), expected.fetchall())
