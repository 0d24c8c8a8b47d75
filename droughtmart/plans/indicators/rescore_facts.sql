WITH scored AS (
    SELECT id_releve, temperature_max AS t, idhc_30j AS i, jours_sans_pluie AS d,
        30 * if(t < 20, 0, if(t > 40, 20, t - 20)) + 4 * if(i < 0, 0, if(i > 150, 150, i))
            + 10 * if(d < 0, 0, if(d > 30, 30, d)) AS fifteenths
    FROM fait_releves_climatiques
)
SELECT id_releve, ((((fifteenths * 100)::BIGINT + 75) // 150) * 0.1)::DECIMAL(5, 2) AS score_risque,
    CASE WHEN fifteenths <= 375 THEN 'Normal' WHEN fifteenths <= 750 THEN 'Modéré'
        WHEN fifteenths <= 1125 THEN 'Élevé' WHEN fifteenths > 1125 THEN 'Critique' END AS niveau_stress_hydrique,
    if(score_risque < 25, 'Faible', if(score_risque < 50, 'Modéré', if(score_risque < 75, 'Élevé', 'Critique')))
        AS categorie_risque,
    t > 35 AS flag_alerte_temperature
FROM scored
