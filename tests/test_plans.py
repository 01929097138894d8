"""Test the distributed primitives against pure Python reference results, using inputs skewed by one hot key."""

import itertools
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodline.plans import workspace
from moodline.plans.components import connected_components
from moodline.plans.joins import salted_lookup_join, prefiltered_by
from moodline.plans.prefix import with_prefix_aggregate, with_series_prefix_aggregate
from moodline.plans.ranking import exact_percentiles, max_per_group
from moodline.plans.workspace import Journal, new_run_folder
from moodline.session import halved_splits, session_settings
from tests.support import (
    MULTI_TASK_CONF,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    rows,
    collect_shuffle_stats,
)


def test_prefix_sum_carries_across_days(spark):
    values = list(range(-5, 40))
    points = [(at(n * 20_000), value) for n, value in enumerate(values)]
    series_df = make_df(spark, points, "time timestamp, value long")
    result = with_series_prefix_aggregate(
        series_df, "before", F.sum, "value", "time"
    ).orderBy("time")
    assert [total for (total,) in rows(result, "before")] == [
        None,
        *itertools.accumulate(values[:-1]),
    ]


def test_prefix_max_carries_across_blocks_that_split_tied_sort_keys(spark):
    rng = random.Random(0)
    records = sorted(
        (rng.choice([1, 1, 1, rng.randrange(9)]), n, rng.randrange(n + 1))
        for n in range(2000)
    )
    unsorted_df = make_df(
        spark, rng.sample(records, len(records)), "major int, minor int, value int"
    )
    with session_settings(spark, MULTI_TASK_CONF):
        result = with_prefix_aggregate(
            unsorted_df, "best", F.max, "value", ["major", "minor"]
        )
    expected = [None, *itertools.accumulate((value for *_, value in records[:-1]), max)]
    assert [
        running_max for (running_max,) in rows(result.orderBy("major", "minor"), "best")
    ] == expected


def test_percentiles_are_exact_within_and_across_bins(spark):
    rng = random.Random(0)
    groups = {
        "one": [7],
        "tied": [5] * 90 + [6] * 10,
        "dense": [rng.randrange(-3_000_000, 3_000_000) for _ in range(3000)],
        "sparse": [rng.randrange(-(10**15), 10**15) for _ in range(21)],
    }
    values = [(key, value) for key, group in groups.items() for value in group]
    counts_df = make_df(spark, values, "key string, v long").groupBy("key", "v").count()
    percents = [1, 50, 90, 95, 100]
    expected = [
        (
            key,
            *(
                sorted(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        rows(exact_percentiles(counts_df, ["key"], "v", percents)), expected
    )


def test_max_per_group_ranks_nan_highest_and_null_lowest(spark):
    candidates = [
        ("a", 1, None),
        ("a", 1, -5.0),
        ("b", 1, math.inf),
        ("b", 1, math.nan),
        ("b", None, 9.0),
    ]
    result = max_per_group(
        make_df(spark, candidates, "key string, t int, v double"), ["key"], ["t", "v"]
    )
    assert_same_rows(rows(result), [("a", 1, -5.0), ("b", 1, math.nan)])


def test_salted_join_matches_left_join_and_distributes_hot_keys(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    facts_df = spark.range(0, 9000, numPartitions=8).withColumn("key", key)
    lookup_df = spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    with session_settings(spark, MULTI_TASK_CONF):
        joined_rows = rows(
            salted_lookup_join(facts_df, lookup_df, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:3] for row in joined_rows], rows(facts_df.join(lookup_df, "key", "left"))
    )
    for hot_key in (0, None):
        assert (
            len(
                {
                    partition_id
                    for key, *_, partition_id in joined_rows
                    if key == hot_key
                }
            )
            >= 4
        )


def test_salted_join_distributes_hot_key_from_single_file_by_row_index(spark, folder):
    spark.range(3000, numPartitions=1).select(F.lit(7).alias("key")).write.parquet(
        folder
    )
    facts_df = spark.read.parquet(folder).select("key", "_metadata.row_index")
    with session_settings(spark, MULTI_TASK_CONF):
        joined_df = salted_lookup_join(
            facts_df, spark.range(9).toDF("key"), ["key"], spread=F.col("row_index")
        )
        partition_sizes = rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        len(partition_sizes) >= 4 and sum(size for (size,) in partition_sizes) == 3000
    )


def test_scratch_tables_are_deleted_when_freed_or_on_context_exit(spark, folder):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": folder}
        ), workspace.Scratch() as scratch:
            first_df = scratch.keep(spark.range(3))
            second_df = scratch.keep(spark.range(4))
            scratch.free(first_df)
            assert (
                second_df.count() == 4
                and len(list(Path(folder, "moodline").iterdir())) == 1
            )
    assert list_data_files(folder) == []


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *(tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    result = connected_components(make_df(spark, edges + edges[:9], "a int, b int"))
    assert_same_rows(
        rows(result),
        [(node, min(members)) for node, members in component_by_node.items()],
    )


def test_journal_reuses_first_completed_result_and_ignores_incomplete_writes(
    spark, folder
):
    Path(folder, "1-broken").mkdir(parents=True)
    assert Journal(spark, folder).keep(1, spark.range(3)).count() == 3
    assert Journal(spark, folder).keep(1, spark.range(9)).count() == 3


def test_journal_release_deletes_only_its_own_writes(spark, folder):
    Journal(spark, folder).keep(1, spark.range(3))
    existing_files = list_data_files(folder)
    journal = Journal(spark, folder)
    for step in (1, 2):
        journal.keep(step, spark.range(5))
        journal.release(step)
    assert list_data_files(folder) == existing_files
    assert journal.finished() == {}


def test_run_folders_are_unique_and_under_configured_directory(spark):
    base_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or workspace.get_shared_folder(spark)
    assert base_dir in new_run_folder(spark)
    assert new_run_folder(spark) != new_run_folder(spark)


def test_cluster_never_falls_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder(spark)


def test_file_written_with_halved_splits_is_read_by_multiple_tasks(spark, folder):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        with halved_splits(spark):
            stored_df = workspace.materialize(
                spark.range(100_000, numPartitions=1).select(F.xxhash64("id")), folder
            )
            assert stored_df.select(F.spark_partition_id()).distinct().count() == 2
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert spark.conf.get("parquet.block.size", None) is None


@pytest.mark.parametrize("keys", [0, 100])
def test_prefiltered_join_shuffles_few_unmatched_rows_and_preserves_all_matches(
    spark, keys
):
    keys_df = workspace.materialize(
        spark.range(1000).withColumn("rank", F.col("id"))
    ).filter(F.col("rank") < keys)
    original_conf = spark.conf.getAll
    with session_settings(spark, MULTI_TASK_CONF), prefiltered_by(keys_df):
        joined_df = make_df(
            spark, [(key,) for key in [None, 7, *range(10_000)]], "id long"
        ).join(keys_df, "id")
        assert max(count for _, count in collect_shuffle_stats(joined_df)) < 500
        assert sorted(rows(joined_df, "id")) == sorted(
            (key,) for key in [7, *range(keys)] if key < keys
        )
    assert spark.conf.getAll == original_conf
