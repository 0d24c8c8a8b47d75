WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), hot AS (
    SELECT *, date_complete - (row_number() OVER (PARTITION BY id_station ORDER BY date_complete))::INTEGER AS wave
    FROM days WHERE temperature_max > 40 AND temperature_max <= 60
)
SELECT id_station, min(date_complete) AS debut, max(date_complete) AS fin, count(*) AS nb_jours,
    count(*) FILTER (temperature_max > 45) AS nb_extremes, max(temperature_max) AS pic,
    first(date_complete ORDER BY temperature_max DESC, date_complete) AS date_pic
FROM hot
GROUP BY id_station, wave
HAVING count(*) >= 3
