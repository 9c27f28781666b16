"""Tests for the shared query plan helpers against brute-force results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, udf

from outlay.plans.checkpoints import get_checkpoint_dir
from outlay.plans.components import connected_components
from outlay.plans.concurrency import run_concurrently
from outlay.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    join_on,
    lookup,
    skew_aware_lookup,
)
from outlay.plans.partitions import rebalance_by
from outlay.plans.quantiles import exact_quantiles
from outlay.plans.ranking import with_global_row_number, with_running_totals, top
from outlay.plans.sieve import Sieve
from tests.builders import collect_multiset, get_final_plan, rows, table


def largest_task_share(df) -> float:
    row_counts = Counter(rows(df.select(spark_partition_id(), *df.columns)))
    partition_sizes = Counter(
        partition_id for partition_id, *_ in row_counts.elements()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_checkpoint_dir_is_read_from_session_config():
    session = make_mock_session("yarn", "hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_required_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (900, "SortMergeJoin")]
)
def test_lookup_broadcasts_only_within_size_limit(spark, configure, limit, join):
    configure({BROADCAST_LIMIT_SETTING: limit})
    df = table(spark, "key string, n int", [("a", 1), (None, 2), ("", 3), ("a", 4)])
    lookup_rows = [("a", "A"), (None, "none"), ("z", "z" * 900)]
    lookup_df = table(spark, "key string, label string", lookup_rows)
    result = lookup(df, lookup_df, ["key"])
    assert join in get_final_plan(result)
    assert collect_multiset(result) == Counter(
        [("a", 1, "A"), (None, 2, "none"), ("", 3, None), ("a", 4, "A")]
    )


@pytest.mark.parametrize(
    "join, how", [(lookup, "left"), (lookup, "semi"), (join_on, "inner")]
)
def test_large_join_splits_skewed_key_across_tasks(
    spark, like_a_cluster, configure, join, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    result = join(df, df.groupBy("key").count(), ["key"], how)
    assert "skew=true" in get_final_plan(result)
    assert largest_task_share(result) < 0.1


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("nullif(id % 2, 0) AS key", "id")
    result = top(df, [desc("id")], 2, per=["key"])
    assert "row_number(), 2, Partial" in get_final_plan(result)
    assert collect_multiset(result) == Counter(
        [(1, 999, 1), (1, 997, 2), (None, 998, 1), (None, 996, 2)]
    )


def test_running_totals_split_skewed_group_and_accumulate_across_partitions(
    spark, like_a_cluster
):
    rng = random.Random(1)
    group_sizes = {"a": 5, None: 3000, "m": 1, "z": 700}
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    result = with_running_totals(
        table(
            spark, "key string, step int, value int", rng.sample(records, len(records))
        ),
        [col("step")],
        per=["key"],
        position=lit(1),
        total=col("value"),
    )
    assert collect_multiset(result, "key", "position", "total") == Counter(
        (key, *entry)
        for key in groups
        for entry in enumerate(accumulate(groups[key]), 1)
    )
    assert largest_task_share(result) < 0.5


def test_global_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    result = with_global_row_number(spark.range(2000, numPartitions=5), [desc("id")])
    assert collect_multiset(result) == Counter(
        (value, 2000 - value) for value in range(2000)
    )
    assert largest_task_share(result) < 0.3


def test_quantiles_are_exact(spark, like_a_cluster):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.randint(1, 10**17) for _ in range(n)] for n in range(1, 10)
    }
    groups[None] = [rng.randint(5_000_000, 5_000_300) for _ in range(2000)]
    groups["ties"] = [1] * 30 + [2] * 10
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "most": Fraction(1)}
    amounts = {
        key: sorted(Decimal(p) / 100 for p in pennies)
        for key, pennies in groups.items()
    }
    records = [(key, amount) for key in amounts for amount in amounts[key]]
    records = table(spark, "key string, amount decimal(18,2)", records)
    assert collect_multiset(
        exact_quantiles(records, ["key"], "amount", **probabilities)
    ) == Counter(
        (key, *[values[math.ceil(q * len(values)) - 1] for q in probabilities.values()])
        for key, values in amounts.items()
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    star = range(2000, 2500)
    edges = [
        *pairwise(chain),
        *[(2250, leaf) for leaf in star],
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(table(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-7},
        {-1, -2},
        set(star),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_rebalance_splits_skewed_key_with_identical_rows(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200"})
    df = spark.range(4000, numPartitions=20).selectExpr(
        "if(id % 4 > 0, 0, id % 5) AS key"
    )
    assert largest_task_share(rebalance_by(df, "key")) < 0.3


def test_rebalance_evaluates_input_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    key_udf = udf(lambda value: udf_calls.add(1) or value % 3, "long")
    rebalance_by(
        spark.range(100, numPartitions=2).select(key_udf("id").alias("key")), "key"
    ).collect()
    assert udf_calls.value == 100


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_duplicate_prefilter_finds_all_duplicates_and_preserves_rows(
    spark, like_a_cluster
):
    df = spark.range(5000).selectExpr("nullif(id % 4900, 0) AS key", "id")
    duplicates_df, unique_df = Sieve.of_repeats(df, ["key"]).split(df)
    assert collect_multiset(duplicates_df) + collect_multiset(
        unique_df
    ) == collect_multiset(df)
    assert collect_multiset(duplicates_df, "key") == {
        (key or None,): 2 for key in range(100)
    }
    assert "hashpartitioning" not in get_final_plan(unique_df)


@pytest.mark.parametrize("limit", [-1, 2000, 10**6])
def test_skew_aware_lookup_matches_left_join_at_any_broadcast_limit(
    spark, configure, limit
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    df = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, id, id % 2), 0) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("nullif(id % 500, 0) AS key", "id AS entry")
    expected = collect_multiset(join_on(df, lookup_df, ["key"], "left"))
    assert collect_multiset(skew_aware_lookup(df, lookup_df, ["key"])) == expected
