WITH facts AS (
    SELECT count(*) AS releves, sum(score_risque * 100)::HUGEINT AS cents, count(score_risque) AS n,
        count(*) FILTER (flag_alerte_temperature) AS alertes_temperature
    FROM fait_releves_climatiques
)
SELECT (SELECT count(*) FROM dim_temps) AS dates, (SELECT count(*) FROM dim_station) AS stations,
    (SELECT count(*) FROM dim_region) AS regions, (SELECT count(*) FROM dim_alerte) AS alertes, releves,
    (sign(cents) * ((abs(cents) + 5 * n) // (10 * n))::BIGINT * 0.1)::DECIMAL(5, 1) AS score_moyen, alertes_temperature
FROM facts
