"""Test that results are unaffected when tasks fail after emitting partial output, as on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tarnhouse.operators.ranking import with_exclusive_prefix_sum
from tarnhouse.operators.sampling import random_split
from tarnhouse.tables.changes import merge
from tests.comparing import assert_same_rows


@pytest.fixture
def steady(spark):
    return spark.range(0, 400, 1, 4).withColumn("kind", F.col("id") % 3)


@pytest.fixture
def shaky(steady):
    """Return the rows of `steady` from tasks that fail on the first attempt and reorder their output on retry."""

    def fail_once(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch.sort_by([("id", "descending")])
            if is_first_attempt:
                raise ConnectionError("the executor is gone")

    return steady.mapInArrow(fail_once, steady.schema)


def test_rows_are_written_exactly_once_under_task_retries(lake, steady, shaky):
    assert_same_rows(lake.save(shaky, "by_kind", ["kind"]), steady)
    assert_same_rows(lake.save_csv(shaky, "export"), steady)
    table = lake.versioned("merged").replace(shaky.filter("kind = 0"))
    version = merge(table, shaky, ["id"])
    assert_same_rows(table.read(), steady)
    assert (version.rows_updated, version.rows_inserted, version.table_rows) == (
        134,
        266,
        400,
    )


def test_random_split_is_deterministic_under_task_retries(steady, shaky):
    weights = {"train": 0.7, "test": 0.3}
    assert_same_rows(
        random_split(shaky, weights, seed=1), random_split(steady, weights, seed=1)
    )


def test_prefix_sum_has_no_gaps_under_task_retries(shaky):
    ranked_df = with_exclusive_prefix_sum(
        shaky, "kind", [F.asc("id")], F.lit(1), "place"
    )
    assert_same_rows(
        ranked_df, [(row_id, row_id % 3, row_id // 3) for row_id in range(400)]
    )
