"""Tests for how dashboard rows are distributed across the tasks that sort and write them."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from droughtmart.operators.dashboard import dashboard
from droughtmart.plans.loads.dashboard import refresh
from droughtmart.schemas import DASHBOARD, FACTS
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.scratch import materialise
from droughtmart.sources.tables import open_tables
from tests.support import assert_same_rows

ROW_COUNT = 24_000


@pytest.fixture
def star_in_files(spark, data, settings, monkeypatch):
    """Yield a factory for a star schema with a given number of fact files, which Spark would read in one task."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "128m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(
        "droughtmart.sizing.SMALL_SPLIT_BYTES", 32 * 1024, raising=False
    )

    def build_star(num_files: int):
        key_exprs = (
            "id AS id_releve",
            "id % 366 + 1 AS id_temps",
            "id % 2 + 1 AS id_station",
            "1L AS id_region",
        )
        facts_df = conform_to_schema(
            spark.range(ROW_COUNT, numPartitions=num_files).selectExpr(*key_exprs),
            FACTS,
        )
        return open_tables(spark, data()).star._replace(
            facts=materialise(facts_df, "facts")
        )

    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield build_star
    spark.conf.unset("spark.sql.files.minPartitionNum")


def collect_write_task_stats(written_df) -> list:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)
    aggregations = F.count("*").alias("rows"), F.count_distinct("mois").alias("months")
    return (
        written_df.withColumn("task", task_id)
        .groupBy("task")
        .agg(*aggregations)
        .collect()
    )


def test_multi_file_facts_are_written_in_parallel_without_shuffle(
    spark, store, star_in_files
):
    star = star_in_files(12)
    written_df = refresh(store, star)
    assert all(
        task.rows <= ROW_COUNT / 4 and task.months == 12
        for task in collect_write_task_stats(written_df)
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    assert_same_rows(written_df, dashboard(star))


def test_single_large_row_group_is_repartitioned_across_tasks(
    store, star_in_files, monkeypatch
):
    monkeypatch.setattr(
        "droughtmart.plans.loads.dashboard.DASHBOARD",
        replace(DASHBOARD, rows_per_task=ROW_COUNT // 4),
    )
    star = star_in_files(1)
    written_df = refresh(store, star)
    assert all(
        task.rows <= ROW_COUNT / 4 for task in collect_write_task_stats(written_df)
    )
    assert_same_rows(written_df, dashboard(star))
