WITH measures AS (
    SELECT id_releve, mesure, zone_geo, saison, v,
        CASE WHEN mesure LIKE 'temperature%' THEN v BETWEEN -50 AND 60
             WHEN mesure = 'humidite_moyenne' THEN v BETWEEN 0 AND 100 ELSE v >= 0 END AS is_valid
    FROM (SELECT * FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station))
    UNPIVOT INCLUDE NULLS (v FOR mesure IN (
        temperature_max, temperature_min, temperature_moy, humidite_moyenne,
        precipitations_jour, wind_speed_max, radiation_solaire
    ))
), means AS (
    SELECT mesure, zone_geo, saison, (sum(v * 100) FILTER (is_valid))::BIGINT AS cents, count(*) FILTER (is_valid) AS n
    FROM measures GROUP BY ALL
)
SELECT id_releve, mesure, zone_geo, saison,
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(7, 2) AS valeur_imputee, n AS nb_valeurs
FROM measures JOIN means USING (mesure, zone_geo, saison)
WHERE v IS NULL
