"""Helpers for computing a DataFrame once and reusing it. All of them tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import setting, get_shared_dir
from tarnhouse.sources.locations import Location, ScopedDirectoryManager


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. The files are retained while the result is in use."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Store `rows` as Parquet in the shared directory until the application ends. Join planning uses the actual size.

    The upstream shuffle files are never read again, so shuffle cleanup is enabled to free their disk space immediately.
    """
    spark = rows.sparkSession
    output_dir = (
        ScopedDirectoryManager(Location(spark, get_shared_dir(spark))).new_temporary()
        / "rows"
    )
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(output_dir.path)
    return spark.read.schema(rows.schema).parquet(output_dir.path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new temporary directory under the shared directory, and delete it on exit."""
    shared_dir = Location(spark, get_shared_dir(spark))
    dir_manager = ScopedDirectoryManager(shared_dir)
    dir_name = dir_manager.new()
    try:
        yield (shared_dir / dir_name).path
    finally:
        dir_manager.remove(dir_name)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in the shared directory until the context exits. Join planning uses the actual size."""
    with scratch_folder(rows.sparkSession) as staging_dir:
        rows.write.parquet(staging_dir)
        yield rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
