WITH measures AS (
    SELECT st_id, horodatage::DATE AS date_complete, max(t) AS temperature_max, min(t) AS temperature_min,
        sum(t * 100)::BIGINT AS t_cents, count(t) AS t_n, sum(h * 100)::BIGINT AS h_cents, count(h) AS h_n,
        max(wind_speed) FILTER (wind_speed >= 0) AS wind_speed_max, count(*) AS nb_releves,
        count(*) FILTER (temp_c NOT BETWEEN -50 AND 60 OR hum_pct NOT BETWEEN 0 AND 100 OR wind_speed < 0)
            AS nb_invalides
    FROM (
        SELECT *, if(temp_c BETWEEN -50 AND 60, temp_c, NULL) AS t, if(hum_pct BETWEEN 0 AND 100, hum_pct, NULL) AS h
        FROM releves_meteo WHERE st_id IS NOT NULL AND horodatage IS NOT NULL
    )
    GROUP BY ALL
)
SELECT st_id, date_complete, temperature_max, temperature_min,
    (sign(t_cents) * ((2 * abs(t_cents) + t_n) // (2 * t_n)) * 0.01)::DECIMAL(5, 2) AS temperature_moy,
    (((2 * h_cents + h_n) // (2 * h_n)) * 0.01)::DECIMAL(5, 2) AS humidite_moyenne, wind_speed_max,
    (
        SELECT max(precip_mm) FROM notifications
        WHERE station_code = st_id AND date_notif = date_complete AND precip_mm >= 0
    ) AS precipitations_jour,
    nb_releves, nb_invalides
FROM measures
