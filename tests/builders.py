"""Row builders with valid defaults, so each test overrides only the fields it exercises."""

from datetime import date, timedelta
from itertools import count

from tests.awkward import calendar_row

START_DATE = date(2024, 1, 1)

_ids = count(1)


def day(date_id: int) -> date:
    """Return the date for a calendar ID, where ID 1 is 1 January 2024."""
    return START_DATE + timedelta(date_id - 1)


def calendar(num_days: int = 366) -> list[dict]:
    return [calendar_row(date_id, day(date_id)) for date_id in range(1, num_days + 1)]


def station(id_station: int, **overrides) -> dict:
    return {
        "id_station": id_station,
        "code_station": f"STN_VAR_{id_station:03d}",
        "nom_station": f"Station {id_station}",
        "ville": "Aïn Var",
        "zone_geo": "Varzane",
        "capteur_type": "Digital",
        "actif": True,
        **overrides,
    }


def region(id_region: int, zone_geo: str, **overrides) -> dict:
    return {
        "id_region": id_region,
        "zone_geo": zone_geo,
        "region_admin": "Oumbrel",
        **overrides,
    }


def fact(id_temps: int, id_station: int = 1, **overrides) -> dict:
    """Build a fact row with an auto-incrementing ID, so call order determines load order."""
    keys = {
        "id_releve": next(_ids),
        "id_temps": id_temps,
        "id_station": id_station,
        "id_region": 1,
    }
    return {**keys, "source_donnee": "Télémesure", **overrides}


def delivered_fact(id_temps: int, id_station: int = 1, **overrides) -> dict:
    """Build a delivered fact row with an auto-incrementing ID, so call order determines arrival order."""
    keys = {
        "id_ligne": next(_ids),
        "id_temps": id_temps,
        "id_station": id_station,
        "id_region": 1,
    }
    return {
        **keys,
        "recu_le": "2024-10-02 05:00",
        "source_donnee": "Télémesure",
        **overrides,
    }


def reading(st_id: int | None, horodatage, temp_c=None, **overrides) -> dict:
    return {
        "st_id": st_id,
        "horodatage": horodatage,
        "temp_c": temp_c,
        "recu_le": "2025-01-01 00:00",
        **overrides,
    }


def notification(station_code: int, date_notif, precip_mm=None, **overrides) -> dict:
    row = {
        "station_code": station_code,
        "date_notif": date_notif,
        "precip_mm": precip_mm,
    }
    return {**row, "recu_le": "2025-01-01 00:00", **overrides}


def dimensions() -> dict[str, list[dict]]:
    """Return dimension rows keyed by table name: the year 2024, stations 1 and 2, their region and one alert type."""
    alert = {
        "id_alerte": 7,
        "type_precip": "Pluie",
        "severity_index": "Jaune",
        "niveau_urgence": 1,
    }
    return {
        "dim_temps": calendar(),
        "dim_station": [station(1), station(2)],
        "dim_region": [
            {"id_region": 1, "zone_geo": "Varzane", "region_admin": "Varzane-Oumbrel"}
        ],
        "dim_alerte": [{**alert, "code_couleur": "YELLOW"}],
    }
