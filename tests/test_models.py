"""Test fitted models against NumPy reference solutions and predictive models against held-out data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from droughtmart.models import (
    climates,
    et0,
    forecast,
    grades,
    homogenise,
    outlook,
    seasons,
    sensor_faults,
    urgency,
)
from droughtmart.operators.star import station_days
from droughtmart.plans import learning
from droughtmart.schemas import CALENDAR, ET0, FACTS, READINGS, STATIONS
from droughtmart.sources.tables import open_tables
from tests.builders import calendar, day, fact, reading, station
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

START_DATE = date(2024, 6, 1)

LATEST_FACTS_SQL = """
    SELECT * FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) LEFT JOIN dim_station USING (id_station)
    QUALIFY id_releve = max(id_releve) OVER (PARTITION BY id_station, date_complete)
"""
VALID_MAX_TEMPERATURES_SQL = f"""
    SELECT id_station, zone_geo, date_complete - DATE '1970-01-01' AS day, temperature_max::DOUBLE AS value
    FROM ({LATEST_FACTS_SQL}) WHERE temperature_max BETWEEN -50 AND 60 ORDER BY id_station, day
"""


def make_station_days(spark, facts, calendar_days=366):
    return station_days(
        make_df(spark, FACTS, facts), make_df(spark, CALENDAR, calendar(calendar_days))
    )


def solve_least_squares(design, target):
    coefficients = np.linalg.lstsq(design, target, rcond=None)[0]
    return coefficients, math.sqrt(np.mean((design @ coefficients - target) ** 2))


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_et0_model_matches_least_squares_fit_per_zone(spark, data_dir):
    examples = run_sql(
        f"""
        SELECT zone_geo, [1, temperature_moy, humidite_moyenne, wind_speed_max, radiation_solaire]::DOUBLE[] AS x,
            (SELECT max(et0_mm)::DOUBLE FROM et0_journalier e
             WHERE e.id_station = f.id_station AND date_et0 = date_complete AND et0_mm BETWEEN 0 AND 20) AS y
        FROM ({LATEST_FACTS_SQL}) f
        WHERE temperature_moy BETWEEN -50 AND 60 AND humidite_moyenne BETWEEN 0 AND 100
            AND wind_speed_max >= 0 AND radiation_solaire >= 0
        """,
        data_dir,
    ).to_pandas()
    rows_by_zone = {
        zone: rows
        for zone, rows in examples.dropna().groupby("zone_geo")
        if len(rows) >= 30
    }
    fitted = {
        zone: model
        for zone, *model in collect_tuples(learning.fit_et0_model(spark, data_dir))
    }
    assert rows_by_zone and fitted.keys() == rows_by_zone.keys()
    for zone, rows in rows_by_zone.items():
        coefficients, rmse = solve_least_squares(np.stack(rows.x), rows.y)
        assert fitted[zone] == pytest.approx([len(rows), *coefficients, rmse], rel=1e-8)


@pytest.mark.parametrize(
    "wind",
    [
        lambda temperature, humidity: 12.3,
        lambda temperature, humidity: temperature + 2 * humidity,
    ],
)
def test_et0_model_is_null_when_feature_is_constant_or_collinear(spark, wind):
    rng = random.Random(0)
    facts = []
    for day_num in range(1, 60):
        temperature = rng.randrange(400) / 10
        humidity = rng.randrange(900) / 10
        measures = {
            "temperature_moy": temperature,
            "humidite_moyenne": humidity,
            "radiation_solaire": rng.randrange(400),
        }
        facts.append(
            fact(
                day_num,
                1 if day_num <= 30 else 2,
                wind_speed_max=round(wind(temperature, humidity), 1),
                **measures,
            )
        )
    service_et0 = [
        {"id_station": row["id_station"], "date_et0": day(row["id_temps"]), "et0_mm": 3}
        for row in facts
    ]
    stations = make_df(spark, STATIONS, [station(1), station(2, zone_geo="Too few")])
    models = et0.fit_by_zone(
        make_station_days(spark, facts), make_df(spark, ET0, service_et0), stations
    )
    assert collect_tuples(models) == [("Varzane", 30, *[None] * 6)]


def test_imputed_et0_is_close_to_held_out_service_values(spark, medium_data):
    tables = open_tables(spark, medium_data)
    is_held_out = F.dayofmonth("date_et0") == 15
    training_et0 = tables.et0.where(~is_held_out)
    days = tables.station_days
    imputed = et0.impute_missing_et0(
        days,
        training_et0,
        tables.stations,
        et0.fit_by_zone(days, training_et0, tables.stations),
    ).toPandas()
    ground_truth = tables.et0.where(F.col("et0_mm").between(0, 20)).dropna().toPandas()
    joined = imputed.merge(ground_truth, on=["id_station", "date_et0"])
    assert {et0_date.day for et0_date in joined.date_et0} == {15}
    assert (joined.et0_mm_x - joined.et0_mm_y).astype(
        float
    ).std() < joined.et0_mm_y.astype(float).std() / 2


def test_seasonal_curve_matches_least_squares_fit_per_station(spark, medium_data):
    result = (
        learning.seasonal_temperature_anomalies(spark, medium_data)
        .orderBy("date_complete")
        .toPandas()
    )
    observations = run_sql(VALID_MAX_TEMPERATURES_SQL, medium_data).to_pandas()
    rows_by_station = {
        id_station: rows
        for id_station, rows in observations.groupby("id_station")
        if len(rows) >= 90
    }
    assert set(result.id_station) == rows_by_station.keys()
    for id_station, rows in result.groupby("id_station"):
        angle = 2 * math.pi / 365.25 * rows_by_station[id_station].day.values
        values = rows_by_station[id_station].value.values
        design = np.column_stack([np.ones(len(rows)), np.cos(angle), np.sin(angle)])
        coefficients, rmse = solve_least_squares(design, values)
        np.testing.assert_allclose(rows.normale, design @ coefficients, rtol=1e-9)
        np.testing.assert_allclose(rows.rmse, rmse, rtol=1e-9)
        np.testing.assert_array_equal(
            rows.anormal, abs(values - design @ coefficients) > 2 * rmse
        )


def test_seasonal_curve_requires_90_days_and_finds_no_anomaly_in_constant_series(spark):
    facts = [
        fact(day_num, id_station, temperature_max=23.4)
        for id_station in (1, 2)
        for day_num in range(id_station, 91)
    ]
    result = seasons.detect_seasonal_anomalies(make_station_days(spark, facts))
    assert collect_tuples(result, "id_station", "anormal") == [(1, False)] * 90


def brute_force_adjustments(observations: pd.DataFrame) -> dict[int, float]:
    """Compute adjusted means from each zone's full design matrix and each station's connected component."""
    adjusted_means = {}
    for _, zone in observations.groupby("zone_geo"):
        station_dummies, day_dummies = (
            pd.get_dummies(zone[name], dtype=float) for name in ("id_station", "day")
        )
        design = np.hstack([station_dummies, day_dummies])
        effects = np.linalg.pinv(design.T @ design, rcond=1e-12, hermitian=True) @ (
            design.T @ zone.value
        )
        day_effects = pd.Series(
            effects[station_dummies.shape[1] :], day_dummies.columns
        )
        for id_station, effect in zip(station_dummies.columns, effects, strict=False):
            component, expanded = set(), {id_station}
            while expanded != component:
                component = expanded
                dates = zone.day[zone.id_station.isin(expanded)].unique()
                expanded = set(zone.id_station[zone.day.isin(dates)])
            adjusted_means[id_station] = effect + day_effects[dates].mean()
    return adjusted_means


def test_adjusted_means_match_full_two_way_fit(spark, data_dir):
    observations = run_sql(VALID_MAX_TEMPERATURES_SQL, data_dir).to_pandas().dropna()
    result = (
        learning.homogenise_station_means(spark, data_dir)
        .toPandas()
        .set_index("id_station")
    )
    assert (
        result.nb_jours.to_dict() == observations.groupby("id_station").size().to_dict()
    )
    assert result.moyenne_brute.to_dict() == pytest.approx(
        observations.groupby("id_station").value.mean().to_dict()
    )
    assert result.moyenne_ajustee.to_dict() == pytest.approx(
        brute_force_adjustments(observations), rel=1e-8
    )


def test_adjusted_means_handle_long_chains_and_disconnected_components_across_arrow_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = random.Random(1)
    chain = [
        (id_station, day_num)
        for id_station in range(1, 41)
        for day_num in range(2 * id_station, 2 * id_station + 3)
    ]
    same_days = [
        (id_station, day_num) for id_station in (50, 51) for day_num in (200, 201, 205)
    ]
    observations = pd.DataFrame(
        [*chain, *same_days, (60, 300)], columns=["id_station", "day"]
    ).assign(zone_geo="Varzane")
    observations["value"] = [rng.randrange(400) / 10 for _ in range(len(observations))]
    facts = [
        fact(row.day, row.id_station, temperature_max=row.value)
        for row in observations.itertuples()
    ]
    stations = make_df(
        spark, STATIONS, [station(id_station) for id_station in range(70)]
    )
    result = (
        homogenise.adjusted_means(make_station_days(spark, facts), stations)
        .toPandas()
        .set_index("id_station")
    )
    assert result.moyenne_ajustee.to_dict() == pytest.approx(
        brute_force_adjustments(observations), rel=1e-7
    )
    np.testing.assert_allclose(
        result.moyenne_ajustee[[50, 51, 60]], result.moyenne_brute[[50, 51, 60]]
    )


def test_zones_are_solved_in_bounded_batches_without_changing_means(spark, monkeypatch):
    sizes = set()
    original_by_date = homogenise._by_date
    monkeypatch.setattr(
        homogenise,
        "_by_date",
        lambda totals, size: sizes.add(size) or original_by_date(totals, size),
    )
    rng = random.Random(2)
    rows = [
        (n, day_num, f"Zone {n // 2}", rng.randrange(400) / 10)
        for n in range(10)
        for day_num in (1, 2 + n % 2)
    ]
    observations = pd.DataFrame(
        rows, columns=["id_station", "day", "zone_geo", "value"]
    )
    days = make_station_days(
        spark,
        [fact(day_num, n, temperature_max=value) for n, day_num, _, value in rows],
    )
    stations = make_df(
        spark, STATIONS, [station(n, zone_geo=f"Zone {n // 2}") for n in range(10)]
    )
    result = (
        homogenise.adjusted_means(days, stations, dates_at_once=8)
        .toPandas()
        .set_index("id_station")
    )
    assert result.moyenne_ajustee.to_dict() == pytest.approx(
        brute_force_adjustments(observations), rel=1e-8
    )
    assert len(result) == 10 and sizes == {9, 6}


def test_chain_of_2000_stations_converges_in_under_50_passes(spark, monkeypatch):
    passes, original_by_date = [], homogenise._by_date
    monkeypatch.setattr(
        homogenise,
        "_by_date",
        lambda *args: passes.append(1) or original_by_date(*args),
    )
    rng = np.random.default_rng(0)
    station_effects = rng.integers(0, 20, 2000)
    day_effects = rng.integers(0, 30, 2001)
    day_nums = rng.permutation(2001)
    rows = [
        (n, int(day_nums[n + step]), int(station_effects[n] + day_effects[n + step]))
        for n in range(2000)
        for step in (0, 1)
    ]
    days = spark.createDataFrame(
        rows, "id_station bigint, day int, heat int"
    ).selectExpr(
        "id_station",
        "date_from_unix_date(day) AS date_complete",
        "CAST(heat AS DECIMAL(5, 2)) AS temperature_max",
    )
    stations = spark.range(2000).selectExpr("id AS id_station", "'Varzane' AS zone_geo")
    result = (
        homogenise.adjusted_means(days, stations).toPandas().sort_values("id_station")
    )
    np.testing.assert_allclose(
        result.moyenne_ajustee, station_effects + day_effects.mean(), atol=1e-6
    )
    assert len(passes) < 50


def test_risk_outlook_matches_transition_matrix_powers(spark, data_dir):
    transitions = run_sql(
        f"""
        WITH kept AS (
            SELECT id_station, zone_geo, date_complete, least(floor(score_risque / 25), 3)::INTEGER AS state
            FROM ({LATEST_FACTS_SQL}) WHERE score_risque BETWEEN 0 AND 100
        )
        SELECT a.zone_geo, a.state AS earlier, b.state AS later
        FROM kept a JOIN kept b ON b.id_station = a.id_station AND b.date_complete = a.date_complete + 1
        """,
        data_dir,
    ).to_pandas()
    states = ("Faible", "Modéré", "Élevé", "Critique")
    expected = {}
    for zone, rows in transitions.groupby("zone_geo"):
        counts = np.zeros((4, 4))
        np.add.at(counts, (rows.earlier, rows.later), 1)
        counts += np.diag(counts.sum(axis=1) == 0)
        for horizon in (1, 7, 30):
            power = np.linalg.matrix_power(
                counts / counts.sum(axis=1, keepdims=True), horizon
            )
            expected |= {
                (zone, horizon, states[a], states[b]): probability
                for (a, b), probability in np.ndenumerate(power)
            }
    result = collect_tuples(learning.risk_outlook(spark, data_dir))
    assert len(result) == len(expected)
    assert {row[:4]: row[4] for row in result} == pytest.approx(expected, abs=1e-12)


def test_risk_outlook_ignores_transitions_across_date_gaps(spark):
    facts = [
        fact(1, score_risque=10),
        fact(2, score_risque=25),
        fact(4, score_risque=99),
    ]
    result = outlook.risk_outlook(
        make_station_days(spark, facts),
        make_df(spark, STATIONS, [station(1)]),
        horizons=[2],
    )
    assert dict(
        collect_tuples(result.where("probabilite > 0"), "depart", "arrivee")
    ) == {
        "Faible": "Modéré",
        "Modéré": "Modéré",
        "Élevé": "Élevé",
        "Critique": "Critique",
    }


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_climate_clustering_yields_four_compact_stable_clusters(spark, request, data):
    result = learning.cluster_station_climates(
        spark, request.getfixturevalue(data)
    ).toPandas()
    features = result[list(climates.CLIMATE_FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.groupe).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.tmax_moyenne.is_monotonic_increasing
    assert np.mean(distances.argmin(axis=1) == result.groupe) >= 0.95
    assert (
        distances[np.arange(len(result)), result.groupe].sum()
        <= (points.values**2).sum() / 2
    )


@pytest.mark.parametrize(
    ("maxima", "groups"),
    [
        ([20, 20, 20], [0, 0, 0]),
        ([30, 20, 30, 20, 20], [1, 0, 1, 0, 0]),
        ([10, 10.01, 10.02, 50], [0, 1, 2, 3]),
    ],
)
def test_climate_cluster_count_is_capped_by_distinct_points(spark, maxima, groups):
    constant_measures = {"humidite_moyenne": 33.3, "precipitations_jour": 0.1}
    facts = [
        fact(1, id_station, temperature_max=temperature, **constant_measures)
        for id_station, temperature in enumerate(maxima)
    ]
    facts += [
        fact(1, 8, temperature_max=99.9, **constant_measures),
        fact(1, 99, temperature_max=1, **constant_measures),
    ]
    stations = make_df(
        spark, STATIONS, [station(id_station) for id_station in range(9)]
    )
    result = climates.cluster_climates(make_df(spark, FACTS, facts), stations)
    assert [row.groupe for row in result.orderBy("id_station").collect()] == groups


def test_forecast_covers_days_with_valid_previous_day_and_beats_persistence_baseline(
    spark, medium_data
):
    result = learning.forecast_temperature(spark, medium_data)
    expected_sql = f"""
        WITH kept AS (SELECT * FROM ({LATEST_FACTS_SQL}) WHERE zone_geo IS NOT NULL AND temperature_max BETWEEN -50 AND 60)
        SELECT a.id_station, a.date_complete, a.temperature_max, b.temperature_max AS temperature_veille
        FROM kept a JOIN kept b ON b.id_station = a.id_station AND b.date_complete = a.date_complete - 1
        WHERE a.date_complete >= DATE '2024-06-01'
    """
    assert_same_rows(result.drop("prevision"), run_sql(expected_sql, medium_data))
    actual, baseline, predicted = np.array(
        collect_tuples(result, "temperature_max", "temperature_veille", "prevision")
    ).T
    assert abs(predicted - actual).mean() < 0.97 * abs(baseline - actual).mean()


@pytest.mark.parametrize("examples", [0, 1, 76, 1000])
def test_forecast_matches_ridge_regression_for_any_training_size(
    spark, small_data, examples
):
    tables = open_tables(spark, small_data)
    all_examples = forecast.build_forecast_examples(
        tables.station_days, tables.stations
    )
    training = all_examples.orderBy("date_complete", "id_station").limit(examples)
    rows = np.array(collect_tuples(training, *forecast.FEATURES, "change")).reshape(
        examples, len(forecast.FEATURES) + 1
    )
    design = np.column_stack([np.ones(examples), rows[:, :-1]])
    expected = np.linalg.solve(
        design.T @ design + forecast.RIDGE_PENALTY * np.eye(7), design.T @ rows[:, -1]
    )
    model = forecast.train_model(training)
    assert [
        model.intercept,
        *(model[f"coef_{name}"] for name in forecast.FEATURES),
    ] == pytest.approx(expected)


def perturb_temperatures_from(days, start_date: date):
    is_perturbed = F.col("date_complete") >= start_date
    return days.withColumn(
        "temperature_max",
        F.col("temperature_max") + F.when(is_perturbed, 5).otherwise(0),
    )


def test_forecast_has_no_leakage_from_target_day_or_later(spark, small_data):
    tables = open_tables(spark, small_data)
    last_day = date(2024, 6, 10)
    original, perturbed = (
        forecast.forecast_temperature(days, tables.stations, START_DATE)
        .where(F.col("date_complete") <= last_day)
        .select("id_station", "date_complete", "prevision")
        for days in (
            tables.station_days,
            perturb_temperatures_from(tables.station_days, last_day),
        )
    )
    assert_same_rows(perturbed, original)


def test_urgency_is_labelled_from_next_7_days_and_meets_auc_threshold(
    spark, medium_data
):
    result = learning.predict_urgent(spark, medium_data)
    expected_sql = f"""
        WITH kept AS (
            SELECT *, coalesce(temperature_max > 40 OR idhc_30j > 100 OR score_risque > 75, false) AS urgent
            FROM ({LATEST_FACTS_SQL}) WHERE zone_geo IS NOT NULL
        )
        SELECT id_station, date_complete, EXISTS (
            FROM kept b WHERE b.id_station = a.id_station AND b.urgent
                AND b.date_complete - a.date_complete BETWEEN 1 AND 7
        ) AS devient_urgent
        FROM kept a WHERE NOT urgent AND date_complete BETWEEN DATE '2024-06-01' AND DATE '2024-09-23'
    """
    assert_same_rows(result.drop("probabilite"), run_sql(expected_sql, medium_data))
    rows = result.toPandas()
    positives = rows.devient_urgent.sum()
    mean_rank = rows.probabilite.rank()[rows.devient_urgent].mean()
    roc_auc = (mean_rank - (positives + 1) / 2) / (len(rows) - positives)
    assert rows.probabilite.between(0, 1).all()
    assert roc_auc >= 0.8


def test_urgency_has_no_leakage_from_later_days(spark, small_data):
    tables = open_tables(spark, small_data)
    original, perturbed = (
        dict(
            collect_tuples(
                urgency.predict_urgent(days, tables.stations, START_DATE, START_DATE),
                "id_station",
                "probabilite",
            )
        )
        for days in (
            tables.station_days,
            perturb_temperatures_from(tables.station_days, START_DATE + timedelta(1)),
        )
    )
    assert original and perturbed == pytest.approx(original)


def test_urgency_without_history_ranks_by_threshold_proximity(spark):
    facts = [
        fact(160, 1, temperature_max=39),
        fact(160, 2, temperature_max=24),
        fact(160, 3),
    ]
    stations = make_df(spark, STATIONS, [station(1), station(2), station(3)])
    result = urgency.predict_urgent(
        make_station_days(spark, facts), stations, START_DATE, day(200)
    )
    assert collect_tuples(result.orderBy(F.desc("probabilite")), "id_station") == [
        (1,),
        (2,),
        (3,),
    ]


def test_predicted_grades_beat_majority_class_baseline(spark, medium_data):
    result = learning.predict_quality_grade(spark, medium_data)
    expected_sql = """
        SELECT id_releve,
            if(qualite_donnee IN ('Excellente', 'Bonne', 'Moyenne', 'Faible'), qualite_donnee, NULL) AS qualite_donnee
        FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station)
        WHERE date_complete >= DATE '2024-06-01'
    """
    assert_same_rows(result.drop("qualite_predite"), run_sql(expected_sql, medium_data))
    rows = result.toPandas()
    labelled = rows.dropna()
    assert rows.qualite_predite.isin(grades.GRADES).all()
    baseline = labelled.qualite_donnee.value_counts(normalize=True).max()
    assert (
        labelled.qualite_predite == labelled.qualite_donnee
    ).mean() >= baseline + 0.1


def test_grade_model_trains_only_on_facts_before_start_date(spark):
    facts = [
        fact(1, qualite_donnee="Moyenne"),
        *(fact(200, qualite_donnee="Faible") for _ in range(5)),
    ]
    tables = (
        make_df(spark, FACTS, facts),
        make_df(spark, CALENDAR, calendar()),
        make_df(spark, STATIONS, [station(1)]),
    )
    assert (
        collect_tuples(grades.predict_grades(*tables, START_DATE), "qualite_predite")
        == [("Moyenne",)] * 5
    )


def test_sensor_faults_detects_injected_faults_without_false_positives(spark):
    # Synthetic weather shared by twelve stations, with one injected fault of each type.
    rng, readings = random.Random(2), []
    for day_num in range(1, 121):
        base_temperature = 20 + day_num / 15 + rng.gauss(0, 3)
        for id_station, hour in (
            (id_station, hour) for id_station in range(12) for hour in (0, 6, 12, 18)
        ):
            temperature = (
                base_temperature + id_station / 3 + 6 * (hour == 12) + rng.gauss(0, 0.6)
            )
            if id_station == 1 and 40 <= day_num <= 43:
                temperature = 23
            if (id_station, day_num, hour) == (2, 50, 6):
                temperature += 20
            if id_station == 3 and day_num > 95:
                temperature += (day_num - 95) * 0.15
            wind = {
                "wind_speed": 0 if id_station == 4 else round(rng.expovariate(0.1), 1)
            }
            timestamp = datetime.combine(day(day_num), datetime.min.time()) + timedelta(
                hours=hour
            )
            readings += [
                reading(id_station, timestamp, round(temperature, 1), **wind)
            ] * (2 if id_station == 5 else 1)
    readings += [
        reading(6, "2024-02-01 03:00", 99.9),
        reading(None, "2024-02-01 03:00", 1),
        reading(6, None, 1),
    ]
    stations = make_df(spark, STATIONS, [station(n) for n in range(12)])
    result = sensor_faults.sensor_faults(
        make_df(spark, READINGS, readings), stations
    ).toPandas()
    date_ranges = result.groupby(["id_station", "capteur", "defaut"]).date_complete.agg(
        ["min", "max"]
    )
    assert list(date_ranges.index) == [
        (1, "temp_c", "bloqué"),
        (2, "temp_c", "pic"),
        (3, "temp_c", "dérive"),
    ]
    stuck, spike, drift = date_ranges.values.tolist()
    assert stuck == [day(41), day(43)]
    assert spike == [day(50), day(50)]
    assert day(95) < drift[0] < day(115) and drift[1] == day(120)


def test_drift_is_detected_in_one_and_two_station_zones_and_with_sparse_history(spark):
    # Synthetic weather with drift injected in stations 0 and 2. Station 2 has half the days, so needs a larger drift.
    rng, readings = random.Random(3), []
    for day_num in range(1, 101):
        base_temperature = 20 + rng.gauss(0, 3)
        for id_station in (n for n in range(9) if n != 2 or day_num % 2):
            drift = max(0, day_num - 80) * {0: 0.2, 2: 0.3}.get(id_station, 0)
            readings.append(
                reading(
                    id_station,
                    f"{day(day_num)} 12:00",
                    round(base_temperature + drift + rng.gauss(0, 0.5), 2),
                )
            )
    zones = ["Pair", "Pair", "Alone", *["Varzane"] * 6]
    stations = make_df(
        spark, STATIONS, [station(n, zone_geo=zone) for n, zone in enumerate(zones)]
    )
    result = sensor_faults.sensor_faults(
        make_df(spark, READINGS, readings), stations
    ).collect()
    assert {(row.id_station, row.defaut) for row in result} == {
        (0, "dérive"),
        (2, "dérive"),
    }
    assert min(row.date_complete for row in result) > day(80)
