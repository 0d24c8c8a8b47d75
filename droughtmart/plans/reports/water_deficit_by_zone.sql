-- Means are rounded through integers, because DuckDB divides decimals as doubles.
WITH zones AS (
    SELECT zone_geo, sum(idhc_30j * 100)::HUGEINT AS cents, count(idhc_30j) AS n,
        count(*) FILTER (idhc_30j < 50) AS normal,
        count(*) FILTER (idhc_30j >= 50 AND idhc_30j <= 100) AS modere,
        count(*) FILTER (idhc_30j > 100) AS critique,
        count(*) AS total_stations
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station)
    WHERE date_complete >= DATE '2024-09-15' - 30
    GROUP BY zone_geo
)
SELECT zone_geo, (sign(cents) * ((abs(cents) + 5 * n) // (10 * n))::BIGINT * 0.1)::DECIMAL(8, 1) AS idhc_moyen,
    normal, modere, critique, total_stations
FROM zones
ORDER BY idhc_moyen DESC NULLS FIRST
