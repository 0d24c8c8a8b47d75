"""Tests for splitting landed files of any size. All files are synthetic, and many are deliberately malformed."""

import json
import os
import random
from contextlib import suppress

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st

from droughtmart.kernels import scan_json_array
from droughtmart.operators import landed
from droughtmart.plans import loads
from droughtmart.schemas import LANDED_FILES
from droughtmart.sources import landing
from tests.support import make_df, collect_tuples

VALIDATION_COLUMNS = ("numero", "motif", "texte")


def make_landed_files_df(spark, contents: dict[str, str]):
    return make_df(
        spark,
        LANDED_FILES,
        [{"nom_fichier": name, "contenu": text} for name, text in contents.items()],
    )


def in_folder(spark, tmp_path, contents: dict[str, str]):
    landing_dir = tmp_path / LANDED_FILES.name
    landing_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        (landing_dir / name).write_bytes(text.encode())
    return landing.read_whole_files(spark, str(landing_dir))


def make_json_record(rain: str, **more: str) -> str:
    fields = {"date": '"2025-01-01"', "station_code": "1", "precip_mm": rain, **more}
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields.items()) + "}"


@hypothesis.settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"[],, \n",
                "[]",
                '{"a":[1.50,"é"]}',
                '"],\\""',
                "\\",
                '"',
                "-1e3",
                "0",
                "}",
            ]
        )
    )
)
def test_json_array_is_split_if_and_only_if_well_formed(fragments):
    text = "[" + "".join(fragments) + "]"
    expected = None
    actual = None
    with suppress(ValueError):
        expected = json.loads(text)
    with suppress(ValueError):
        actual = [
            json.loads(text.encode()[start:end])
            for start, end, _ in scan_json_array(text.encode(), "a")
        ]
    assert actual == expected


def test_validation_and_rounding_match_between_small_and_140_mb_files(spark, tmp_path):
    records = {
        make_json_record("1.00499999999999999999"): (None, 1.0),
        make_json_record("1.004" + "9" * 60): (None, 1.0),
        make_json_record("-100.5e-2"): (None, -1.01),
        make_json_record("1e-999999999"): (None, 0),
        make_json_record("null", alert_msg=r'"\"], {é"'): (None, None),
        make_json_record("9999.995"): ("precip_mm", None),
        make_json_record("true"): ("precip_mm", None),
        make_json_record("2", station_code="1.0"): ("station_code", 2),
        json.dumps(make_json_record("1")): ("date", None),
        "[" * 50_000 + "]" * 50_000: ("date", None),
    }
    padding = [make_json_record("0", padding=f'"{"x" * 2**20}"')] * 140
    contents = {
        "small.json": f"[{','.join(records)}]",
        "large.json": "[\n" + ",\n".join([*records, *padding]) + "\n]\n",
    }
    parsed_df = landed.parse_notification_files(in_folder(spark, tmp_path, contents))
    rows = sorted(
        collect_tuples(
            parsed_df, "nom_fichier", "numero", "motif", "precip_mm", "alert_msg"
        )
    )
    large_file_rows, small_file_rows = (
        [row[2:] for row in rows if row[0] == name]
        for name in ("large.json", "small.json")
    )
    assert [row[:2] for row in small_file_rows] == list(
        records.values()
    ) and small_file_rows[4][2] == '"], {é'
    assert large_file_rows == small_file_rows + [(None, 0, None)] * 140


def test_split_json_read_matches_whole_file_read(spark, tmp_path, settings):
    rng = random.Random(0)

    def make_message() -> str:
        fragments = rng.choices([*',,"\\[]{}é\n', '"},{"'], k=rng.choice([3, 60]))
        return json.dumps("".join(fragments), ensure_ascii=False)

    records = [
        make_json_record(
            f"{n}.005", alert_msg=make_message(), more=f"[[1, {make_message()}], {{}}]"
        )
        for n in range(120)
    ]
    all_items = " ,\n".join([*records, "1", '","', "[0,0]", *records])
    subset = ",".join(records[:40])
    spaces = " " * 5_000
    well_formed = {
        "relevés [1].json": f"\n [{all_items}]\n",
        "empty.json": f"[{spaces}]",
        "small.json": f"[{records[0]}]",
    }
    malformed = [
        f"[{subset},]",
        f"[,{subset}]",
        f"[{subset}],",
        f"[{subset}],[{subset}]",
        f"[{subset},,{subset}]",
        f"[{subset},x,{subset}]",
    ]
    malformed += [
        f"[{subset}",
        f'["{subset}]',
        f'{{"all": [{subset}]}}',
        f"\N{BOM}[{subset}]",
        f"[{subset}}}",
        f"[{spaces},{spaces}]",
    ]
    contents = well_formed | {
        f"flawed {index}.json": text for index, text in enumerate(malformed)
    }
    columns = ("nom_fichier", "numero", "motif", "precip_mm", "alert_msg")
    expected = collect_tuples(
        landed.parse_notification_files(make_landed_files_df(spark, contents)), *columns
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    settings(split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    files_df = in_folder(spark, tmp_path, contents)
    assert files_df.filter("file.length > 4096").count() == len(contents) - 1
    assert sorted(
        collect_tuples(landed.parse_notification_files(files_df), *columns)
    ) == sorted(expected)
    assert len(expected) == 244 + len(malformed) and [row[2] for row in expected].count(
        "not a JSON array"
    ) == len(malformed)


def test_feed_without_files_does_not_open_unrelated_files(spark, tmp_path):
    in_folder(spark, tmp_path, {"huge.txt": ""})
    os.truncate(tmp_path / LANDED_FILES.name / "huge.txt", 3 * 2**30)
    files_df = in_folder(spark, tmp_path, {})
    assert (
        landed.parse_readings_files(files_df).collect()
        == landed.parse_notification_files(files_df).collect()
        == []
    )


def test_split_csv_read_matches_whole_file_read(spark, tmp_path, settings):
    lines = (
        f"2025-01-01 10:00:00,{station_id},2.5,,{'é' if station_id % 97 == 0 else 4}"
        for station_id in range(3000)
    )
    header = landed.READINGS_HEADER
    valid_line = "2025-01-01 10:00:00,1,2,3,4"
    contents = {
        "relevés [1] 100%.csv": "\N{BOM}"
        + "\r\n".join(
            [header, "", *lines, f"{valid_line}\r{valid_line}", header, valid_line]
        ),
        "cut.csv": f"\N{BOM}{header}\n{valid_line}\r\n{valid_line}\r",
        "twice.csv": f"\N{BOM}\N{BOM}{header}",
        "mark.csv": "\N{BOM}",
        "late.csv": "\n".join(["x", *[header] * 3000]),
    }
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    files_df = in_folder(spark, tmp_path, contents)
    blocks_df = (
        landing.read_lines(files_df, landing.get_file_paths(files_df))
        .filter("nom_fichier LIKE 'rel%'")
        .select("block")
    )
    assert blocks_df.distinct().count() > 5
    actual, expected = (
        collect_tuples(
            landed.parse_readings_files(source_df).orderBy("nom_fichier", "numero"),
            "nom_fichier",
            "st_id",
            *VALIDATION_COLUMNS,
        )
        for source_df in (files_df, make_landed_files_df(spark, contents))
    )
    assert [row for row in actual if row[2]] == [row for row in expected if row[2]]
    assert [row[:4] for row in actual] == [row[:4] for row in expected] and len(
        actual
    ) == 3008
    assert [row[4] for row in actual if not row[2]] == ["x", "", f"\N{BOM}{header}"]


@pytest.mark.parametrize(
    ("ingest", "ending", "text"),
    [
        (
            loads.ingest_readings_csv,
            "csv",
            f"{landed.READINGS_HEADER}\n2025-01-01 10:00:00,1,2,3,4",
        ),
        (loads.ingest_notifications_json, "json", f"[{make_json_record('1')}]"),
    ],
)
def test_ingested_file_is_not_reopened(spark, tmp_path, store, ingest, ending, text):
    in_folder(spark, tmp_path, {f"a.{ending}": text})
    ingest(spark, str(tmp_path), store.folder.root)
    # This sparse file is too large to read as a single value or line, so opening it would fail the run.
    os.truncate(tmp_path / LANDED_FILES.name / f"a.{ending}", 3 * 2**30)
    in_folder(spark, tmp_path, {f"b.{ending}": text})
    assert ingest(spark, str(tmp_path), store.folder.root).count() == 2
