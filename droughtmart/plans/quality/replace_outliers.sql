WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), measures AS (
    SELECT id_releve, id_station, date_complete, mesure, v,
        CASE WHEN mesure LIKE 'temperature%' THEN v BETWEEN -50 AND 60
             WHEN mesure = 'humidite_moyenne' THEN v BETWEEN 0 AND 100 ELSE v >= 0 END AS is_valid
    FROM days UNPIVOT (v FOR mesure IN (
        temperature_max, temperature_min, temperature_moy, humidite_moyenne,
        precipitations_jour, wind_speed_max, radiation_solaire
    ))
), past AS (
    SELECT o.id_releve, o.mesure, o.v, sum(b.v * 100)::BIGINT AS cents, count(b.v) AS n
    FROM measures o
    LEFT JOIN measures b ON b.id_station = o.id_station AND b.mesure = o.mesure AND b.is_valid
        AND b.date_complete BETWEEN o.date_complete - 7 AND o.date_complete - 1
    WHERE NOT o.is_valid
    GROUP BY ALL
)
SELECT id_releve, mesure, v::DECIMAL(7, 2) AS valeur_origine,
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(7, 2) AS valeur_corrigee, n AS nb_valeurs
FROM past
