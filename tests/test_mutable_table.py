"""Test in-place updates to partitioned tables, including crash recovery."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodline.sources import mutable
from moodline.sources.mutable import DeltaTable, MutableTable
from tests.support import assert_same_rows, list_data_files, make_df, rows

SCHEMA = "key string, value int, part int"
SEED_ROWS = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, None)]


@pytest.fixture
def table(spark, folder):
    seeded_table = MutableTable(spark, folder, SCHEMA, "part")
    seeded_table.upsert(make_df(spark, SEED_ROWS, SCHEMA), "key")
    return seeded_table


def test_upsert_rewrites_only_affected_partitions(spark, folder, table):
    files_before = list_data_files(f"{folder}/part=2")
    table.upsert(make_df(spark, [("a", 10, 1), ("e", 5, None)], SCHEMA), "key")
    assert_same_rows(rows(table.read()), [("a", 10, 1), *SEED_ROWS[1:], ("e", 5, None)])
    assert list_data_files(f"{folder}/part=2") == files_before
    assert list(Path(folder, "_journal").iterdir()) == []


def test_next_run_recovers_interrupted_partition_swap_exactly_once(
    spark, folder, table, monkeypatch
):
    def crash_after_deleting_partition(*_):
        shutil.rmtree(f"{folder}/part=1")
        raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(mutable, "replace_partitions", crash_after_deleting_partition)
        table.upsert(make_df(spark, [("a", 10, 1)], SCHEMA), "key")

    MutableTable(spark, folder, SCHEMA, "part").upsert(
        make_df(spark, [("e", 5, 1)], SCHEMA), "key"
    )
    reopened_table = MutableTable(spark, folder, SCHEMA, "part")
    assert_same_rows(
        rows(reopened_table.read()), [("a", 10, 1), *SEED_ROWS[1:], ("e", 5, 1)]
    )


def test_deltas_are_compacted_and_consistent_across_restarts_replays_and_crashes(
    spark, folder
):
    def open_table() -> DeltaTable:
        schema = spark.range(0).withColumn("n", F.col("id")).schema
        return DeltaTable(
            spark,
            folder,
            schema,
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
            fan_in=2,
        )

    table = open_table()
    assert rows(table.read()) == []
    for step in (0, 1, 2, 2, 5):
        table.append(step, spark.range(2).withColumn("n", F.lit(1).cast("long")))
    assert len(list(Path(folder).iterdir())) == 1
    Path(folder, "steps_0_9_9_unfinished").mkdir()
    for step in (6, 7):
        open_table().append(
            step, spark.range(1).withColumn("n", F.lit(10).cast("long"))
        )
    assert_same_rows(rows(open_table().read()), [(0, 24), (1, 4)])
