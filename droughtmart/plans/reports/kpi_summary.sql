WITH figures AS (
    SELECT count(*) AS stations,
        unnest(['KPI 1 - IDHC', 'KPI 2 - Température', 'KPI 5 - Score Risque']) AS indicateur,
        (unnest([sum(idhc_30j), sum(temperature_max), sum(score_risque)]) * 100)::HUGEINT AS cents,
        unnest([count(idhc_30j), count(temperature_max), count(score_risque)]) AS n,
        unnest([
            count(*) FILTER (idhc_30j > 100),
            count(*) FILTER (temperature_max > 40),
            count(*) FILTER (score_risque > 75)
        ]) AS critiques
    FROM fait_releves_climatiques
)
SELECT indicateur, stations, (sign(cents) * ((abs(cents) + 5 * n) // (10 * n))::BIGINT * 0.1)::DECIMAL(8, 1) AS moyenne,
    critiques
FROM figures
