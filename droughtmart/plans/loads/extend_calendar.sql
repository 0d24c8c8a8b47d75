WITH lacking AS (
    SELECT generate_series::DATE AS d FROM generate_series(DATE '2000-01-01', DATE '2100-12-31', INTERVAL 1 DAY)
    EXCEPT SELECT date_complete FROM dim_temps
)
SELECT (SELECT coalesce(max(id_temps), 0) FROM dim_temps) + row_number() OVER (ORDER BY d) AS id_temps,
    d AS date_complete, year(d)::SMALLINT AS annee, month(d)::SMALLINT AS mois, day(d)::SMALLINT AS jour,
    quarter(d)::SMALLINT AS trimestre, week(d)::SMALLINT AS semaine_annee, dayname(d) AS jour_semaine,
    isodow(d) >= 6 AS est_weekend,
    CASE WHEN mois IN (12, 1, 2) THEN 'Hiver' WHEN mois <= 5 THEN 'Printemps' WHEN mois <= 8 THEN 'Eté'
        ELSE 'Automne' END AS saison
FROM lacking
