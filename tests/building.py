"""Test helpers for building small DataFrames from tuples and writing input files."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tarnhouse.operators.schemas import as_schema


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(as_schema(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_schema(schema))


def write_text_file(directory: Path, name: str, *lines: str) -> str:
    """Write a text file to `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text("\n".join(lines), encoding="utf-8")
    return str(directory)


def write_parquet_file(
    directory: Path, name: str, schema: str, rows: Iterable[tuple]
) -> str:
    """Write a Parquet file to `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), directory / f"{name}.parquet")
    return str(directory)


def make_corrupted_copies(text: str, count: int) -> list[str]:
    """Return distinct mutations of a JSON string, each with a short span deleted or replaced by a random token."""
    rng, mutations = random.Random(0), set()
    tokens = ["", *'{}[],:"\\ 0.e-\t', "},", "},{", "}]", "[{", "null", '"x"']
    for _ in range(count):
        start = rng.randrange(len(text) + 1)
        mutations.add(
            text[:start]
            + rng.choice(tokens)
            + text[start + rng.choice([0, 0, 1, 2, 3, 8]) :]
        )
    return sorted(mutations)


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def remove_last_commit(checkpoint_dir: str) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(checkpoint_dir.removeprefix("file:")) / "commits"
    max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)).unlink()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
