WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), months AS (
    SELECT id_station, annee, mois, count(*) AS nb_jours,
        avg(temperature_max) FILTER (temperature_max BETWEEN -50 AND 60) AS tmax_moyenne,
        (sum(precipitations_jour) FILTER (precipitations_jour >= 0))::DECIMAL(10, 2) AS pluie_totale
    FROM days
    GROUP BY ALL
)
SELECT m.*, b.nb_jours AS nb_jours_avant, b.tmax_moyenne AS tmax_moyenne_avant, b.pluie_totale AS pluie_totale_avant
FROM months m
LEFT JOIN months b ON b.id_station = m.id_station AND b.mois = m.mois AND b.annee = m.annee - 1
