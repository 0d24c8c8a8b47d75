WITH stations AS (
    SELECT nom_station, ville, zone_geo, max(temperature_max) AS record_chaleur,
        count(*) FILTER (temperature_max > 40) AS jours_alerte,
        count(*) FILTER (temperature_max > 45) AS jours_extreme,
        sum(temperature_max * 100)::HUGEINT AS cents, count(temperature_max) AS n
    FROM fait_releves_climatiques JOIN dim_station USING (id_station)
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, n), (sign(cents) * ((abs(cents) + 5 * n) // (10 * n))::BIGINT * 0.1)::DECIMAL(5, 1) AS moyenne
FROM stations
WHERE record_chaleur > 40
ORDER BY record_chaleur DESC
