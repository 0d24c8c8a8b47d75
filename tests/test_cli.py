"""Test the command-line interface."""

import shutil

import pytest

from droughtmart.cli import main
from droughtmart.plans.catalogue import JOBS, expected_sql
from tests.support import assert_same_rows, run_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_parameters_are_exposed_as_cli_options(spark, small_data, tmp_path):
    assert (
        main(
            [
                "recent_dashboard",
                small_data,
                "--as-of",
                "2024-10-07",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert {
        str(row.date_complete)
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {"2024-09-30"}


def test_sql_runs_on_loaded_warehouse(spark, small_data, tmp_path, capsys):
    assert (
        main(
            [
                "load_warehouse",
                small_data,
                "--warehouse-dir",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
        == 0
    )
    statement = """
        SELECT count(*) > 0 AND count(*) = (SELECT count(*) FROM v_alertes_urgentes) AS complete
        FROM mv_dashboard_kpis WHERE date_complete < CURRENT_DATE + INTERVAL '7 days'
    """
    assert main(["sql", str(tmp_path), statement]) == 0
    assert "|true " in capsys.readouterr().out


def test_invalid_data_prints_error_and_exits_nonzero(spark, small_data, capsys):
    assert main(["audit_fact_rules", small_data, "--strict"]) == 1
    assert "droughtmart: Stored facts break their rules" in capsys.readouterr().err


def test_missing_table_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["kpi_summary", str(tmp_path)]) == 1
    assert "fait_releves_climatiques.parquet" in capsys.readouterr().err


def test_loads_csv_into_new_warehouse_and_lists_stale_directories(
    spark, tmp_path, capsys
):
    csv_files = {
        "dim_temps": "id_temps,date_complete,annee,mois,saison\r\n1,2024-01-01,2024,1,Hiver\r\n",
        "dim_region": "zone_geo,region_admin,superficie_ha,id_region\r\nVarzane,Varzane-Oumbrel,1200,1\r\n",
        "dim_station": "id_station,code_station,nom_station,zone_geo\r\n1,STN_VAR_001,Aïn Var,Varzane\r\n",
        "fait_releves": "id_temps,id_station,id_region,idhc_30j,source_donnee\r\n1,1,1,61.5,Télémesure\r\n",
    }
    for name, content in csv_files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(["setup", warehouse_dir])
        == main(["load_csv", str(tmp_path), warehouse_dir, "--show", "0"])
        == 0
    )
    main(
        [
            "sql",
            warehouse_dir,
            """SELECT count(*) AS "Modéré" FROM mv_dashboard_kpis WHERE categorie_idhc = 'Modéré'""",
        ]
    )
    assert "|Modéré|\n+------+\n|1     |" in capsys.readouterr().out
    main(["stale", warehouse_dir])
    (seeded_regions_dir,) = capsys.readouterr().out.splitlines()
    assert seeded_regions_dir.startswith(f"{warehouse_dir}/dim_region/write=")


def test_follow_processes_available_files_and_stops(spark, small_data, tmp_path):
    (tmp_path / "notifications").mkdir()
    shutil.copy(f"{small_data}/notifications.parquet", tmp_path / "notifications")
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "follow",
                "water_deficit",
                small_data,
                str(tmp_path),
                str(tmp_path / "live"),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_sql(expected_sql(JOBS["stream_water_deficit"]), small_data),
    )
