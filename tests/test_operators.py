"""Tests that compare the reusable operators with brute-force Python reference implementations."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators import quality, sampling, skew
from tarnhouse.operators.change_capture import ChangeFeed
from tarnhouse.operators.encoding import TargetEncoder, build_category_index
from tarnhouse.operators.joins import (
    compare_sets,
    key_grid,
    matched_rows,
    salted_join,
    size_aware_join,
    unmatched_rows,
)
from tarnhouse.operators.profiling import approximate_profile, exact_profile
from tarnhouse.operators.quality import (
    CountMismatch,
    Rule,
    audit_constraints,
    expect_count,
    rule_metrics,
)
from tarnhouse.operators.ranking import compute_roc_auc
from tarnhouse.operators.sampling import (
    SAMPLING_KEY,
    in_sample,
    random_split,
    with_sampling_key,
)
from tarnhouse.operators.schemas import SchemaMismatch, as_schema, enforce_schema
from tests.building import get_final_plan, make_df
from tests.comparing import assert_same_rows, collect_rows

FEED = ChangeFeed(
    keys=("key",),
    attributes=("value",),
    sequence=("time", "arrival"),
    deletes="operation = 'DELETE'",
)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small inputs use multiple shuffle partitions, as large inputs would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def generate_random_changes(count=300):
    choice = random.Random(1).choice
    keys = [None, *range(40), *[0] * 20]
    times = [None, *range(10)]
    return [
        (
            choice(keys),
            choice(times),
            n,
            choice(["NEW", "DELETE", None]),
            choice(["a", "b", None]),
        )
        for n in range(count)
    ]


def replay_changes(changes, as_of_time):
    state = {}
    for key, time, _, operation, value in sorted(
        change for change in changes if None not in change[:2]
    ):
        if time <= as_of_time and operation == "DELETE":
            state.pop(key, None)
        elif time <= as_of_time:
            state[key] = value
    return state


@pytest.mark.parametrize("moment", [-1, 4, 9])
def test_as_of_and_rollback_match_change_replay(spark, moment):
    changes = generate_random_changes()
    changes_df = make_df(
        spark, "key int, time int, arrival int, operation string, value string", changes
    )
    snapshot = replay_changes(changes, moment)
    state = replay_changes(changes, math.inf)
    assert dict(collect_rows(FEED.as_of(changes_df, moment).drop("time"))) == snapshot
    for key, action, value in collect_rows(FEED.rollback(changes_df, moment)):
        assert (action == "insert") == (key not in state)
        if action == "delete":
            del state[key]
        else:
            assert state.get(key, "absent") != value
            state[key] = value
    assert state == snapshot


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, many_slices):
    choice = random.Random(2).choice
    rows = [
        (choice([0, 0, 1, 2, None]), choice([None, *range(30), *[5] * 15]))
        for _ in range(400)
    ]
    positives, negatives = (
        [score for label, score in rows if label == target and score is not None]
        for target in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    scores = {
        "plain": F.col("score"),
        "one_class": F.when(F.col("label") == 1, F.col("score")),
        "void": F.lit(None),
    }
    assert_same_rows(
        compute_roc_auc(make_df(spark, "label int, score int", rows), "label", scores),
        [
            (
                "plain",
                len(positives),
                len(negatives),
                sum(pair_scores) / len(pair_scores),
            ),
            ("one_class", len(positives), 0, None),
            ("void", 0, 0, None),
        ],
    )


def test_category_index_orders_by_frequency_then_code_point(spark, many_slices):
    values = random.Random(3).choices(
        ["", " ", "A", "a", "Ｚ", "𝒜", *map(str, range(40))], k=150
    )
    ranked = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    index_df = build_category_index(
        make_df(spark, "code string", zip([*values, None])), ["code"]
    )
    assert_same_rows(
        index_df, [("code", *entry, rank) for rank, entry in enumerate(ranked)]
    )


def test_target_encoder_smooths_rare_and_unseen_categories_toward_global_mean(spark):
    train_df = make_df(
        spark, "code string, late int", [("a", 1), ("b", 0), ("b", 0), ("b", 0)]
    )
    encoder = TargetEncoder.learn(train_df, ["code"], "late", smoothing=1)
    encoded_df = encoder.encode(
        make_df(spark, "code string", zip(["a", "b", "new", None]))
    )
    assert_same_rows(
        encoded_df, [("a", 1.25 / 2), ("b", 0.25 / 4), ("new", 0.25), (None, 0.25)]
    )


def test_sampling_keys_are_independent_of_row_order_and_duplicate_chunking(spark):
    rows = [(0, None)] * 500 + [(n, "x") for n in range(500)]
    keyed_rows = collect_rows(
        with_sampling_key(make_df(spark, "n int, s string", rows))
    )
    assert_same_rows(
        with_sampling_key(
            make_df(spark, "n int, s string", rows[::-1]).repartition(3), 7
        ),
        keyed_rows,
    )
    assert_same_rows([row[:2] for row in keyed_rows], rows)
    assert len({row[2] for row in keyed_rows}) == len(rows)


def test_sampling_key_generation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sampling, "ROWS_PER_TASK", 2000, raising=False)
    keyed_df = with_sampling_key(
        spark.range(0, 60_000, 1, 2).selectExpr("id % 50000 AS n")
    )
    partition_sizes = [
        size for _, size in keyed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3000
    assert "Aggregate" not in get_final_plan(keyed_df).rpartition("Exchange ")[2]


def test_duplicate_rows_are_split_and_sampled_independently(spark):
    rows_per_label = 10_000
    df = spark.range(3 * rows_per_label).select((F.col("id") % 3).alias("label"))
    split_counts = dict(
        random_split(df, {"train": 7, "test": 3}, 1)
        .filter("label = 0")
        .groupBy("split")
        .count()
        .collect()
    )
    assert sum(split_counts.values()) == rows_per_label
    assert abs(split_counts["train"] - 0.7 * rows_per_label) < 3 * math.sqrt(
        rows_per_label
    )
    sample_df = (
        with_sampling_key(df)
        .filter(in_sample("label", {0: 0.3, 1: 1.0}, 1))
        .drop(SAMPLING_KEY)
    )
    sample_counts = dict(sample_df.groupBy("label").count().collect())
    assert abs(sample_counts.pop(0) - 0.3 * rows_per_label) < 3 * math.sqrt(
        rows_per_label
    )
    assert sample_counts == {1: rows_per_label}


def test_null_join_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left_df = make_df(
        spark, "note string, key int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    right_df = make_df(spark, "key int", zip([1, 1, None, 3]))
    assert_same_rows(matched_rows(left_df, right_df, ["key"]), [("a", 1), ("a", 1)])
    assert_same_rows(
        unmatched_rows(left_df, right_df, ["key"]), [("b", 2), ("c", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("right_type", ["int", "bigint"])
def test_salted_join_matches_builtin_join(
    spark, without_adaptive_help, monkeypatch, how, right_type
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    left_keys = [1, 3, 4, None] * 30 + [2, *range(10, 50)]
    right_keys = [2, 3, 5, None] * 30 + [1, 1, *range(30, 70)]
    left_df = make_df(
        spark, "key int, a int", [(key, i % 7) for i, key in enumerate(left_keys)]
    )
    right_df = make_df(spark, f"b int, key {right_type}", enumerate(right_keys))
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert "_lane" in get_final_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_size_aware_join_matches_builtin_join_with_one_shuffle_per_side(
    spark, without_adaptive_help, monkeypatch, how
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    left_df = make_df(
        spark, "a int, key int", enumerate([1, 3, 4, None] * 30 + [2, *range(10, 50)])
    )
    right_df = make_df(
        spark,
        "b int, key bigint",
        enumerate([2, 3, 5, None] * 30 + [1, 1, *range(30, 70)]),
    )
    joined_df = size_aware_join(left_df, right_df, ["key"], how)
    plan = get_final_plan(joined_df)
    assert "_lane" in plan and plan.count("Exchange ") == 2
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_compare_sets_matches_union_subtract_and_intersect(spark):
    left, right = (
        make_df(spark, "key int", zip(keys))
        for keys in ([1, 1, 2, None], [2, 3, None, None])
    )
    results = {
        "union": left.union(right).distinct(),
        "minus": left.subtract(right),
        "intersect": left.intersect(right),
    }
    expected = [
        (operation, *row)
        for operation, df in results.items()
        for row in collect_rows(df)
    ]
    assert_same_rows(compare_sets(left, right), expected)


def test_key_grid_returns_cartesian_product(spark):
    grid_df = key_grid(
        make_df(spark, "row int", zip(range(20))),
        make_df(spark, "col string", zip("abc")),
    )
    assert_same_rows(grid_df, list(product(range(20), "abc")))


def test_null_result_fails_rule_but_passes_constraint(spark):
    df = make_df(spark, "n int", zip([1, 0, None]))
    assert_same_rows(
        rule_metrics(df, [Rule("positive", "n > 0")]), [("positive", "warn", 1, 2)]
    )
    assert_same_rows(
        audit_constraints(df, {"positive": "n > 0"}), [("positive", 3, 1, False, 2)]
    )


def test_drops_all_rows_from_every_file_violating_a_fail_rule(spark):
    df = make_df(
        spark,
        "file string, n int",
        [("a", 1), ("a", 0), ("b", None), ("c", -1), ("d", 1), ("d", 99)],
    )
    metrics_df = rule_metrics(
        df, [Rule("positive", "n > 0", "fail"), Rule("small", "n < 9")], ["file"]
    )
    assert_same_rows(
        quality.drop_failed_units(df, metrics_df, "file"), [("d", 1), ("d", 99)]
    )


def test_invalid_rule_action_and_count_mismatch_raise(spark):
    with pytest.raises(ValueError, match="ignore"):
        Rule("positive", "n > 0", "ignore")
    with pytest.raises(CountMismatch):
        expect_count(spark.range(2), 3, "the copy")


def test_schema_mismatch_reports_all_invalid_columns(spark):
    with pytest.raises(SchemaMismatch) as exc_info:
        enforce_schema(
            make_df(spark, "b int, extra int, a string", []),
            as_schema("a int, b int, lacking int"),
        )
    assert exc_info.value.issues == [
        ("extra", "extra_column"),
        ("a", "type_mismatch"),
        ("lacking", "missing_column"),
    ]


def test_approximate_profile_is_within_error_bounds(spark):
    count = 200_000
    df = spark.range(count).selectExpr(
        "id * id AS square", "if(id % 4 = 0, NULL, repeat('x', id % 3)) AS text"
    )
    profile = {row.column_name: row for row in approximate_profile(df).collect()}
    square_stats = profile["square"]
    assert (square_stats.min_value, square_stats.max_value) == (0, (count - 1) ** 2)
    assert square_stats.distinct_estimate == pytest.approx(count, rel=0.05)
    for quantile, value in (
        (0.25, square_stats.q25),
        (0.5, square_stats.q50),
        (0.75, square_stats.q75),
    ):
        assert (
            math.sqrt(value).is_integer()
            and abs(math.sqrt(value) - quantile * count) <= 0.01 * count
        )
    assert profile["text"][1:] == (count, count // 4, 3, *[None] * 5)


def test_profiles_handle_nulls_and_empty_input(spark):
    df = make_df(
        spark,
        "`a.b` double, big bigint, void int",
        [(0.0, 2**60, None), (-0.0, 2**60 + 1, None)],
    )
    for profile_fn, distinct_col in (
        (exact_profile, "distinct_count"),
        (approximate_profile, "distinct_estimate"),
    ):
        columns = ("column_name", "null_count", distinct_col, "max_value")
        expected = [("a.b", 0, 1, 0.0), ("big", 0, 2, 2.0**60), ("void", 2, 0, None)]
        assert_same_rows(profile_fn(df).select(*columns), expected)
        empty_profile = profile_fn(df.limit(0)).collect()
        assert_same_rows(
            [[row[name] for name in columns] for row in empty_profile],
            [(n, 0, 0, None) for n in df.columns],
        )
