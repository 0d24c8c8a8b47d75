WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), fed AS (
    SELECT st_id AS id_station, horodatage::DATE AS date_complete, count(*) AS n,
        max(temp_c) FILTER (temp_c BETWEEN -50 AND 60) AS temperature_flux
    FROM releves_meteo WHERE st_id IS NOT NULL AND horodatage IS NOT NULL GROUP BY ALL
)
SELECT id_station, date_complete, if(temperature_max BETWEEN -50 AND 60, temperature_max, NULL) AS temperature_fait,
    temperature_flux, (temperature_fait - temperature_flux)::DECIMAL(6, 2) AS ecart,
    CASE WHEN n IS NULL THEN 'fait_seul' WHEN id_releve IS NULL THEN 'flux_seul' WHEN ecart IS NULL THEN 'incomparable'
        WHEN abs(ecart) > 2 THEN 'ecart' ELSE 'conforme' END AS statut
FROM days FULL JOIN fed USING (id_station, date_complete)
WHERE date_complete BETWEEN (SELECT min(date_complete) FROM days) AND (SELECT max(date_complete) FROM days)
    AND date_complete BETWEEN (SELECT min(date_complete) FROM fed) AND (SELECT max(date_complete) FROM fed)
