"""Boundary value tests for column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from droughtmart.functions import codes, dates, fields, geo, kpis, numeric
from droughtmart.schemas import (
    ALERTS,
    BIGINT,
    BOOLEAN,
    DATE,
    FACTS,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from tests.support import make_df, collect_tuples

AMOUNT_TYPE = DecimalType(8, 2)
SCORE_INPUTS = Table(
    "inputs",
    columns(
        **FACTS.types("temperature_max", "idhc_30j", "jours_sans_pluie"),
        **ALERTS.types("niveau_urgence")
    ),
)


def evaluate(spark, function, data_type, values) -> list:
    df = make_df(
        spark,
        Table("values", columns(value=data_type)),
        [{"value": value} for value in values],
    )
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def make_score_inputs_df(spark, rows):
    return make_df(
        spark,
        SCORE_INPUTS,
        [dict(zip(SCORE_INPUTS.schema.names, row, strict=True)) for row in rows],
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (kpis.deficit_from_rain, {0: 30, 5: 15, 10: 0, 12: 0, None: None}),
        (
            kpis.deficit_category,
            {
                49.99: "Normal",
                50: "Modéré",
                100: "Modéré",
                100.01: "Critique",
                None: "Critique",
            },
        ),
        (
            kpis.heat_status,
            {
                40: "Normal",
                40.01: "Alerte",
                45: "Alerte",
                45.01: "Extrême",
                None: "Normal",
            },
        ),
        (
            kpis.drought_status,
            {
                10: "Normal",
                20: "Sécheresse modérée",
                21: "Sécheresse sévère",
                None: "Normal",
            },
        ),
        (
            kpis.risk_category,
            {
                24.99: "Faible",
                25: "Modéré",
                50: "Élevé",
                75: "Critique",
                None: "Critique",
            },
        ),
        (
            kpis.stress_level,
            {
                25: "Normal",
                25.01: "Modéré",
                50: "Modéré",
                75: "Élevé",
                75.01: "Critique",
                None: None,
            },
        ),
        (
            kpis.rain_severity,
            {
                15: "RAS",
                15.1: "Jaune",
                30: "Jaune",
                50: "Orange",
                50.1: "Rouge",
                None: None,
            },
        ),
        (kpis.precipitation_type, {0: "Aucune", 0.01: "Pluie", None: None}),
        (
            lambda value: numeric.clip(value, 0, 10),
            {-1: 0, 3.5: 3.5, 11: 10, None: None},
        ),
    ],
)
def test_threshold_boundaries(spark, function, expected):
    assert evaluate(spark, function, AMOUNT_TYPE, expected) == list(expected.values())


@pytest.mark.parametrize("scale", [1, 2])
def test_ratios_are_rounded_once_half_away_from_zero(spark, scale):
    cases = list(
        product(
            ["0", "0.05", "-0.05", "0.15", "-7.77", "49999.99", "999999999999.95"],
            [1, 2, 3, 10, 10**6],
        )
    )
    table = Table("ratios", columns(amount=DecimalType(18, 2), count=BIGINT))
    df = make_df(
        spark,
        table,
        [{"amount": amount, "count": count} for amount, count in [*cases, ("1", 0)]],
    )
    actual = [
        row[0]
        for row in df.select(
            numeric.rounded_ratio(F.col("amount"), F.col("count"), scale)
        ).collect()
    ]
    step = Decimal(1).scaleb(-scale)
    assert actual == [
        *(
            (Decimal(amount) / count).quantize(step, ROUND_HALF_UP)
            for amount, count in cases
        ),
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DecimalType(5, 2),
            {" 7 ": 7, "+21.445": 21.45},
            ["1e2", "19,7", ".5", "5.", "7\n"],
        ),
        (DecimalType(5, 2), {"-0.005": -0.01, "999.994": 999.99}, ["999.995"]),
        (
            INT,
            {"6.5": 7, "-6.5": -7, "2147483647.4": 2**31 - 1},
            ["2147483647.5", "NaN", ""],
        ),
        (BOOLEAN, {" tRUE ": True, "False": False}, ["yes", "1", "t"]),
        (TEXT, {" a b ": "a b", "\ta": "\ta", "NaN": "NaN"}, ["", "  "]),
    ],
)
def test_parse_field_casts_valid_values_and_nulls_invalid_ones(
    spark, data_type, readable, unreadable
):
    actual = evaluate(
        spark,
        lambda text: fields.parse_field(text, data_type),
        TEXT,
        [*readable, *unreadable],
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_code_standardisation_is_idempotent_and_never_truncates_numbers(spark):
    valid_codes = {
        " stn-var-7 ": "STN_VAR_007",
        "Stn  zéb__00": "STN_ZÉB_000",
        "STN_VAR - 0012345": "STN_VAR_12345",
    }
    invalid_codes = ["STN_VAR", "STN_12_004", "STN_OUM_7B", "STN_VAR_7\n", "", None]
    expected = [*valid_codes.values(), *[None] * len(invalid_codes)]
    assert (
        evaluate(spark, codes.standardised, TEXT, [*valid_codes, *invalid_codes])
        == expected
    )
    assert evaluate(spark, codes.standardised, TEXT, expected) == expected


def test_calendar_attributes_at_week_and_season_boundaries(spark):
    days = [date(2024, 1, 6), date(2024, 2, 29), date(2024, 6, 1), date(2024, 12, 30)]
    actual = evaluate(
        spark, lambda day: F.struct(*dates.calendar_attributes(day)), DATE, days
    )
    assert [tuple(row)[1:] for row in actual] == [
        (2024, 1, 6, 1, 1, "Saturday", True, "Hiver"),
        (2024, 2, 29, 1, 9, "Thursday", False, "Hiver"),
        (2024, 6, 1, 2, 22, "Saturday", True, "Eté"),
        (2024, 12, 30, 4, 1, "Monday", False, "Hiver"),
    ]


def test_hours_between_ignores_daylight_saving_transitions(spark):
    start = dates.timestamp_ntz_literal(datetime(2025, 3, 30, 1))
    end_times = ["2025-03-30 02:30", "2025-03-30 04:00"]
    assert evaluate(
        spark, lambda end: dates.hours_between(start, end), TIMESTAMP_NTZ, end_times
    ) == [1.5, 3]


def test_great_circle_distances(spark):
    zero = F.lit(0)
    actual = evaluate(
        spark,
        lambda lon: geo.great_circle_km(zero, zero, zero, lon),
        AMOUNT_TYPE,
        [0, 90, 180, 359],
    )
    assert actual == pytest.approx([0, 10007.543, 20015.087, 111.195], abs=1e-3)
