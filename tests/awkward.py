"""Small edge-case tables: boundary values, nulls, ties, duplicates, a skewed station key and special characters.

All data is synthetic, including the corrupted files and fields.
"""

import json
import random
from datetime import date, datetime, timedelta

START_DATE = date(2023, 8, 20)
CALENDAR_DAYS = 440
STATION_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -3, 2**40]
HOT_STATION, UNKNOWN_ID = 1, 9_000_000
ZONES = ["Varzane", "Zébrouk-Est", "Zébrouk-Ouest", "Ou", 'Oued, "Sec"']
EDGE_CASE_STRINGS = [
    "Aïn",
    " outer ",
    'a "quote"',
    "com,ma",
    "two\nlines",
    "cr\r\nlf",
    "bare\rcr",
    "back\\",
    '\\"',
    "",
    "#1",
    "雨🌧",
]
TEMPERATURES = [
    None,
    -99.9,
    -50.01,
    -50,
    -42.05,
    -0.05,
    20,
    32.5,
    35,
    40,
    40.01,
    45,
    45.01,
    60,
    60.01,
    999.99,
]
RAINFALL_AMOUNTS = [
    None,
    -0.01,
    0.01,
    0.04,
    0.05,
    10,
    15,
    15.01,
    30,
    30.04,
    50,
    50.01,
    9999.95,
]
SEVERITIES = ["RAS", "RAS", "Jaune", "Orange", "Rouge", "rouge", "Rouge ", "", None]
PRECIPITATION_TYPES = [
    "Pluie",
    "Pluie",
    "Aucune",
    "Grêle",
    "Gre\u0302le",
    "Neige",
    "pluie",
    None,
]
NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    " 7 ",
    "+3",
    "-0.004",
    "-0.005",
    "0021.445",
    "-99.9",
    "99.9",
    "101",
    "999.994",
]
INVALID_NUMERIC_STRINGS = [
    "nan",
    "1e2",
    "19,7",
    ".5",
    "5.",
    "7\n",
    "\t7",
    "٣",
    "--",
    "999.995",
    "2147483647.5",
    "9" * 45,
]
STATION_CODES = [
    " stn-var-7 ",
    "STN_VAR_0001",
    "stn zéb - 00",
    "STN__ΩΜΕ_12345",
    "STN_VAR_" + "9" * 13,
    "STN_VAR_002\n",
    None,
]
INVALID_STATION_CODES = [
    "STN_ZE\u0301B_1",
    "STN_VA_1",
    "STN_12_004",
    "",
    "OU",
    "xOUEx",
    "ZÉBVAR",
]


def _day(index: int) -> date:
    return START_DATE + timedelta(index)


def _date_id(index: int) -> int:
    return (index + 100) % CALENDAR_DAYS + 1


def calendar_row(id_temps: int, day: date) -> dict:
    return {
        "id_temps": id_temps,
        "date_complete": day,
        "annee": day.year,
        "mois": day.month,
        "jour": day.day,
        "trimestre": (day.month + 2) // 3,
        "semaine_annee": day.isocalendar().week,
        "jour_semaine": f"{day:%A}",
        "est_weekend": day.isoweekday() > 5,
        "saison": ("Hiver", "Printemps", "Eté", "Automne")[day.month % 12 // 3],
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def amount(self, low, high):
        return round(self.uniform(low, high), 2)

    def station(self, *extra_ids):
        return self.mostly(
            self.choice([*STATION_IDS[:5], *STATION_IDS[-2:], UNKNOWN_ID, *extra_ids]),
            [HOT_STATION],
            0.35,
        )

    def station_attributes(self) -> dict:
        return {
            "nom_station": self.choice(EDGE_CASE_STRINGS),
            "ville": self.choice(EDGE_CASE_STRINGS[:2]),
            "zone_geo": self.choice([*ZONES[:3], "varzane"]),
            "altitude": self.mostly(400, [None, -101, -100, 5000, 5001]),
            "capteur_type": self.mostly("Digital", ["Analogique", "digital"]),
            "latitude": self.mostly(
                self.choice([31, 31.1, 31.25]), [None, 21, 36, 36.000001, 0]
            ),
            "longitude": self.mostly(self.choice([-7.9, -8, -8.3]), [None, -17, -1, 0]),
        }

    def fact(self, id_station: int, index: int) -> dict:
        loaded_at = datetime.combine(_day(index + 1), datetime.min.time())
        return {
            "id_temps": self.mostly(_date_id(index), [UNKNOWN_ID, -7], 0.02),
            "id_station": id_station,
            "id_alerte": self.choice([None, 11, 12, 13, 14, UNKNOWN_ID]),
            "id_region": self.mostly(id_station % 4 + 1, [2, UNKNOWN_ID]),
            "temperature_max": self.mostly(self.amount(37, 47), TEMPERATURES, 0.25),
            "temperature_min": self.mostly(self.amount(-9, 9), TEMPERATURES),
            "temperature_moy": self.mostly(
                self.amount(10, 30), [None, None, *TEMPERATURES], 0.25
            ),
            "humidite_moyenne": self.mostly(
                self.amount(0, 100), [None, -0.01, 0, 100, 100.01]
            ),
            "precipitations_jour": self.mostly(0, RAINFALL_AMOUNTS, 0.12),
            "wind_speed_max": self.mostly(self.amount(0, 50), [None, -1, 0]),
            "radiation_solaire": (
                None
                if id_station == 2
                else self.mostly(self.amount(90, 400), [None, -9.9, 99999.99])
            ),
            "idhc_30j": self.mostly(
                self.amount(60, 160),
                [None, -3.2, 0, 37.5, 49.99, 50, 100, 500, 500.01],
                0.4,
            ),
            "flag_alerte_temperature": self.choice([True, True, False, None]),
            "jours_sans_pluie": self.choice(
                [None, -1, 0, 0, 10, 11, 15, 20, 21, 30, 31, 2**31 - 1]
            ),
            "score_risque": self.mostly(
                self.amount(0, 100),
                [None, -5, 24.99, 25, 50, 75, 75.01, 80.2, 100, 140],
                0.5,
            ),
            "niveau_stress_hydrique": self.choice(
                ["Normal", "Modéré", "Élevé", "Critique", "E\u0301levé", "", None]
            ),
            "qualite_donnee": self.choice(
                ["Excellente", "Bonne", "Moyenne", "Faible", "bonne", None]
            ),
            "source_donnee": self.choice(EDGE_CASE_STRINGS),
            "date_chargement": self.mostly(
                loaded_at,
                [None, datetime(2024, 9, 10), datetime(2024, 3, 31, 2, 30)],
                0.01,
            ),
            "date_maj": self.choice([None, loaded_at + timedelta(microseconds=1)]),
        }

    def facts(self) -> list[dict]:
        day_indices = [*range(25), *range(128, 140), *range(345, 402)]
        station_ids = [*STATION_IDS[:5], *STATION_IDS[-2:], UNKNOWN_ID]
        rows = [
            self.fact(id_station, index)
            for id_station in station_ids
            for index in day_indices
            if self.random() < 0.92
        ]
        rows += [
            self.fact(HOT_STATION, self.mostly(380, day_indices, 0.3))
            for _ in range(300)
        ]
        self.shuffle(rows)
        return [{"id_releve": 3 * i - 50, **row} for i, row in enumerate(rows)]

    def moment(self) -> datetime:
        """Return a random timestamp near the end of the fact data or around a Europe/Paris DST transition."""
        start = self.choice(
            [datetime(2024, 9, 18), datetime(2024, 10, 25, 2), datetime(2025, 3, 28, 2)]
        )
        hours = self.choice([0, 6, 24, 24, 47, 48, 48, 49, 72, 120, 168, 192, 240])
        return start + timedelta(
            hours=hours, microseconds=self.mostly(0, [-1, 1, 1800 * 10**6], 0.2)
        )

    def reading(self) -> dict:
        event_time = self.moment()
        return {
            "st_id": self.station(None),
            "horodatage": self.mostly(event_time, [None], 0.03),
            "temp_c": self.mostly(self.amount(-3, 44), TEMPERATURES, 0.3),
            "hum_pct": self.mostly(self.amount(0, 100), [None, -1, 100, 100.01], 0.3),
            "wind_speed": self.mostly(self.amount(0, 60), [None, -1, 0], 0.3),
            "recu_le": event_time.replace(microsecond=0)
            + timedelta(minutes=self.choice([-1, 0, 0, 1440, 1441, 200_000])),
        }

    def notification(self) -> dict:
        return {
            "station_code": self.station(None),
            "date_notif": self.mostly(_day(self.randrange(380, 445)), [None], 0.03),
            "precip_mm": self.mostly(0, RAINFALL_AMOUNTS[:-1], 0.2),
            "type_precip": self.choice(PRECIPITATION_TYPES),
            "severity_index": self.choice(SEVERITIES),
            "alert_msg": self.choice([None, *EDGE_CASE_STRINGS[:2]]),
            "recu_le": self.moment(),
        }

    def et0(self) -> dict:
        return {
            "id_station": self.station(None),
            "date_et0": self.mostly(
                _day(self.choice([*range(25), *range(340, 440)])), [None], 0.02
            ),
            "et0_mm": self.mostly(
                self.amount(0, 9), [None, -0.01, 0, 20, 20.01, 99.9, 99.9]
            ),
        }

    def delivered_fact(self) -> dict:
        def numeric_string(low, high):
            return self.mostly(
                self.mostly(str(self.amount(low, high)), NUMERIC_STRINGS, 0.08),
                INVALID_NUMERIC_STRINGS,
                0.015,
            )

        return {
            "recu_le": self.choice(
                ["2024-10-02 05:00", "2024-10-02 05:00:00.000001", "2025-03-30 02:00"]
            ),
            "id_temps": self.mostly(
                _date_id(self.randrange(370, 408)), [None, UNKNOWN_ID], 0.03
            ),
            "id_station": self.station(None),
            "id_region": self.mostly(2, [None, UNKNOWN_ID], 0.03),
            "temperature_max": numeric_string(30, 46),
            "temperature_moy": numeric_string(10, 30),
            "temperature_min": numeric_string(-9, 9),
            "humidite_moyenne": numeric_string(0, 100),
            "precipitations_jour": numeric_string(0, 4),
            "wind_speed_max": numeric_string(0, 50),
            "radiation_solaire": numeric_string(90, 400),
            "idhc_30j": numeric_string(0, 600),
            "jours_sans_pluie": numeric_string(0, 30),
            "score_risque": numeric_string(0, 100),
            "niveau_stress_hydrique": self.mostly(
                "Élevé", [" Normal ", "", None, "CRITIQUE", "x" * 21], 0.08
            ),
            "flag_alerte_temperature": self.mostly(
                "True", [" fALSE ", "false", "", None, "oui", "1", "NaN"]
            ),
            "qualite_donnee": self.mostly("Bonne", ["Faible ", None, "bonne"], 0.05),
            "source_donnee": self.mostly(
                self.choice(EDGE_CASE_STRINGS), [None, "é" * 30 + " ", "é" * 31], 0.05
            ),
        }

    def delivered_station(self) -> dict:
        edge_case_overrides = [
            {"nom_station": "n" * 101},
            {"ville": "é" * 50},
            {"zone_geo": "z" * 51},
            {"capteur_type": None},
        ]
        return {
            "recu_le": datetime(2024, 10, self.choice([1, 8])),
            "code_station": self.mostly(
                f"stn_var {self.randrange(40)}",
                [*STATION_CODES, *INVALID_STATION_CODES],
                0.5,
            ),
            **self.station_attributes(),
            **self.mostly({}, edge_case_overrides),
        }

    def readings_file(self) -> str:
        invalid_timestamps = [
            "2025-02-30 10:00:00",
            "2025-03-01 24:00:00",
            "2025-3-1 1:00:00",
            "2025-03-01",
            "2025-03-01T10:00:00",
        ]
        lines = []
        for _ in range(self.randrange(40)):
            fields = [
                self.mostly("2025-03-30 02:30:00", [*invalid_timestamps, ""]),
                self.mostly(
                    "7", ["-7", "+7", "007", "7.0", "", "x", str(2**63 - 1), str(2**63)]
                ),
                *(
                    self.mostly(
                        "21.5", [*NUMERIC_STRINGS[1:], *INVALID_NUMERIC_STRINGS], 0.2
                    )
                    for _ in range(self.mostly(3, [0, 2, 4, 9]))
                ),
            ]
            lines.append(
                ",".join(
                    self.mostly(text, [f'"{text}"'] * 5 + [f'"{text}', '"'])
                    for text in fields
                )
            )
        header = "timestamp,st_id,temp_c,hum_pct,wind_speed"
        header_line = self.mostly(
            header,
            ["\ufeff" + header, header + " ", "\n" + header, header.upper()],
            0.4,
        )
        return self.choice(["\n", "\r\n", "\n\n"]).join(
            [header_line, *lines]
        ) + self.choice(["", "\n"])

    def notices_file(self) -> str:
        rainfall_values = [
            3,
            -0.005,
            21.445,
            9999.994,
            9999.995,
            1e-7,
            1e30,
            "1.5",
            None,
            True,
            [],
        ]
        records = []
        for _ in range(self.randrange(30)):
            record = {
                "date": self.mostly(
                    "2024-02-29",
                    ["2023-02-29", "2024-2-9", "2024-02-29 ", 20240229, None, {"a": 1}],
                ),
                "station_code": self.mostly(
                    7, ["7", 7.0, -7, 2**63 - 1, 2**63, True, None, [7]], 0.3
                ),
                "precip_mm": self.mostly(1.5, rainfall_values, 0.5),
                "type_precip": self.choice(PRECIPITATION_TYPES),
                "severity_index": self.choice(SEVERITIES),
                "alert_msg": self.choice(["]", '"},{', *EDGE_CASE_STRINGS]),
                "relais": {"date": "x", "Date": [1]},
            }
            payload = {
                name: value for name, value in record.items() if self.random() < 0.95
            }
            records.append(self.mostly(payload, [None, 5, "text", [payload], {}], 0.1))
        text = json.dumps(
            records,
            indent=self.choice([None, 2]),
            ensure_ascii=self.choice([True, False]),
        )
        return self.mostly(
            text,
            [
                text[:-9],
                text + "]",
                text + text,
                f"{text},{text}",
                f'{{"a":{text}}}',
                "null",
            ],
            0.3,
        )


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + generator.choices(rows, k=len(rows) // 10)

    def generate_delivery_rows(row_factory, count: int) -> list[dict]:
        return [
            {"id_ligne": line_id, **row_factory()}
            for line_id in generator.sample(range(-5, 2 * count), count)
        ]

    alerts = [
        ("Pluie", "Orange", 2),
        ("Aucune", "RAS", 0),
        ("Grêle", "Rouge", 3),
        ("Pluie", "Orange", 2),
    ]
    files = {
        "vide.csv": "",
        "vide.json": "",
        "rien.json": " [ ] ",
        "autre.txt": generator.readings_file(),
    }
    files |= {f"relevés_{i}.csv": generator.readings_file() for i in range(25)}
    files |= {f"avis_{i}.json": generator.notices_file() for i in range(30)}
    return {
        "dim_temps": [
            calendar_row(_date_id(index), _day(index))
            for index in range(CALENDAR_DAYS)
            if index != 360
        ],
        "dim_region": [
            {
                "id_region": region_id,
                "zone_geo": zone,
                "region_admin": EDGE_CASE_STRINGS[region_id % 2 + 3],
                "superficie_ha": generator.choice([None, 0, 1234.56]),
                "population": generator.choice([None, 2**31 - 1]),
                "risque_secheresse": generator.choice([None, "Moyen", "moyen"]),
            }
            for region_id, zone in enumerate(ZONES, start=1)
        ],
        "dim_alerte": [
            {
                "id_alerte": alert_id,
                "type_precip": precip_type,
                "severity_index": severity,
                "niveau_urgence": urgency,
                "code_couleur": "RED",
            }
            for alert_id, (precip_type, severity, urgency) in enumerate(
                [*alerts, ("x", "y", 4)], start=11
            )
        ],
        "dim_station": [
            {
                "id_station": id_station,
                "code_station": f"STN_VAR_{i:03d}" if i else "STN_ZÉB_0998",
                **generator.station_attributes(),
                "date_installation": generator.choice(
                    [None, _day(-9), _day(12), _day(999)]
                ),
                "actif": generator.mostly(True, [False, None], 0.3),
            }
            for i, id_station in enumerate(STATION_IDS)
        ],
        "fait_releves_climatiques": generator.facts(),
        "releves_meteo": add_duplicates([generator.reading() for _ in range(900)]),
        "notifications": add_duplicates([generator.notification() for _ in range(900)]),
        "et0_journalier": add_duplicates([generator.et0() for _ in range(2500)]),
        "faits_livres": generate_delivery_rows(generator.delivered_fact, 900),
        "stations_livrees": generate_delivery_rows(generator.delivered_station, 200),
        "fichiers_sources": [
            {"nom_fichier": name, "recu_le": "2025-01-01 00:00", "contenu": content}
            for name, content in files.items()
        ],
    }
