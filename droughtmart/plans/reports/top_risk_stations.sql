WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), months AS (
    SELECT zone_geo, annee, mois, id_station, count(*) AS nb_jours,
        (((sum(score_risque * 100)::BIGINT + 5 * count(*)) // (10 * count(*))) * 0.1)::DECIMAL(5, 1) AS score_moyen
    FROM days JOIN dim_station USING (id_station)
    WHERE score_risque BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT zone_geo, annee, mois,
    (row_number() OVER (PARTITION BY zone_geo, annee, mois ORDER BY score_moyen DESC, id_station))::INTEGER AS rang,
    id_station, score_moyen, nb_jours
FROM months
QUALIFY rang <= 10
