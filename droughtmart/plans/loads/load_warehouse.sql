WITH measures AS (
    SELECT st_id AS id_station, horodatage::DATE AS date_complete, max(t) AS t_max, min(t) AS t_min,
        sum(t * 100)::BIGINT AS t_cents, nullif(count(t), 0) AS t_n,
        sum(h * 100)::BIGINT AS h_cents, nullif(count(h), 0) AS h_n,
        max(wind_speed) FILTER (wind_speed >= 0) AS wind
    FROM (
        SELECT *, if(temp_c BETWEEN -50 AND 60, temp_c, NULL) AS t, if(hum_pct BETWEEN 0 AND 100, hum_pct, NULL) AS h
        FROM releves_meteo WHERE horodatage IS NOT NULL
    )
    GROUP BY ALL
), rain AS (
    SELECT station_code AS id_station, date_notif AS date_complete, max(precip_mm) AS p
    FROM notifications WHERE precip_mm >= 0 GROUP BY ALL
), spells AS (
    SELECT *, count(*) FILTER (p > 0) OVER (PARTITION BY id_station ORDER BY date_complete) AS rains
    FROM measures JOIN dim_station USING (id_station) LEFT JOIN rain USING (id_station, date_complete)
), scored AS (
    SELECT *, if(p > 10, 0, 30 - 3 * p) AS i,
        count(*) FILTER (p = 0) OVER (PARTITION BY id_station, rains ORDER BY date_complete) AS d,
        30 * if(t_max < 20, 0, if(t_max > 40, 20, t_max - 20)) + 4 * i + 10 * least(d, 30) AS fifteenths
    FROM spells
)
SELECT id_station, date_complete,
    coalesce((SELECT min(id_region) FROM dim_region r WHERE r.zone_geo = scored.zone_geo), 1) AS id_region,
    round(t_max, 1)::DECIMAL(5, 2) AS temperature_max, round(t_min, 1)::DECIMAL(5, 2) AS temperature_min,
    (sign(t_cents) * ((abs(t_cents) + 5 * t_n) // (10 * t_n)) * 0.1)::DECIMAL(5, 2) AS temperature_moy,
    (((h_cents + 5 * h_n) // (10 * h_n)) * 0.1)::DECIMAL(5, 2) AS humidite_moyenne,
    round(p, 1)::DECIMAL(6, 2) AS precipitations_jour, round(wind, 1)::DECIMAL(6, 2) AS wind_speed_max,
    round(i, 1)::DECIMAL(8, 2) AS idhc_30j, d::INTEGER AS jours_sans_pluie,
    ((((fifteenths * 100)::BIGINT + 75) // 150) * 0.1)::DECIMAL(5, 2) AS score_risque,
    CASE WHEN fifteenths <= 375 THEN 'Normal' WHEN fifteenths <= 750 THEN 'Modéré'
        WHEN fifteenths <= 1125 THEN 'Élevé' WHEN fifteenths > 1125 THEN 'Critique' END AS niveau_stress_hydrique,
    t_max > 35 AS flag_alerte_temperature, 'Bonne' AS qualite_donnee, 'ETL Minimal' AS source_donnee
FROM scored
