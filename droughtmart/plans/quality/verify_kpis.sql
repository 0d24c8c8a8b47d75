WITH gaps AS (
    SELECT *, temperature_max AS t, score_risque AS s,
        s - 2 * if(t < 20, 0, if(t > 40, 20, t - 20)) - 0.4 * if(idhc_30j > 100, 100, idhc_30j)
            - if(jours_sans_pluie > 20, 20, jours_sans_pluie) AS gap
    FROM fait_releves_climatiques
)
SELECT id_releve, gap::DECIMAL(14, 3) AS ecart_score,
    coalesce(abs(gap) > 0.2, false) AS score_faux,
    coalesce(t <> 40 AND flag_alerte_temperature <> (t > 40), false) AS flag_faux,
    coalesce(
        s NOT IN (25, 50, 75)
        AND niveau_stress_hydrique <> if(s < 25, 'Normal', if(s < 50, 'Modéré', if(s < 75, 'Élevé', 'Critique'))),
        false
    ) AS niveau_faux
FROM gaps
WHERE score_faux OR flag_faux OR niveau_faux
