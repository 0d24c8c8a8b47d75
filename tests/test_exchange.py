"""Tests for export formats as read by external tools, sampling, and the database sink."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from droughtmart.operators import exchange as layouts
from droughtmart.schemas import FACTS
from droughtmart.sources.formats import create_empty_df
from droughtmart.sources.tables import open_tables
from tests.builders import dimensions, fact, station
from tests.support import assert_same_rows


def exported_files(store, layout) -> list[Path]:
    return list(Path(store.folder.path(layout.name)).rglob("part-*"))


def exported_lines(store, layout) -> list[str]:
    return [
        line
        for file in exported_files(store, layout)
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark, small_data):
    facts_df = open_tables(spark, small_data).facts
    sample_df = layouts.sample(facts_df, 50, seed=1).select("id_releve")
    assert_same_rows(
        sample_df,
        facts_df.orderBy(F.xxhash64(F.lit(1), "id_releve"))
        .limit(50)
        .select("id_releve"),
    )
    assert_same_rows(
        sample_df,
        layouts.sample(facts_df.repartition(5, "id_temps"), 50, seed=1).select(
            "id_releve"
        ),
    )
    assert (
        sample_df.intersect(
            layouts.sample(facts_df, 50, seed=2).select("id_releve")
        ).count()
        < 10
    )
    assert layouts.sample(facts_df, 10_000, seed=1).count() == facts_df.count()
