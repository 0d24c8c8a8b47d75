WITH zones AS (
    SELECT zone_geo, sum(jours_sans_pluie) * 100 AS cents, count(jours_sans_pluie) AS n,
        count(*) FILTER (jours_sans_pluie > 10) AS vigilance,
        count(*) FILTER (jours_sans_pluie > 20) AS alerte_secheresse,
        max(jours_sans_pluie) AS record_secheresse
    FROM fait_releves_climatiques JOIN dim_station USING (id_station)
    GROUP BY zone_geo
)
SELECT zone_geo, (sign(cents) * ((abs(cents) + 5 * n) // (10 * n))::BIGINT * 0.1)::DECIMAL(11, 1) AS jours_secs_moyens,
    vigilance, alerte_secheresse, record_secheresse
FROM zones
ORDER BY jours_secs_moyens DESC NULLS FIRST
