-- Compares every pair, which only a small table allows.
WITH located AS (
    SELECT * FROM dim_station WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT a.id_station, b.id_station AS id_voisin,
        2 * 6371 * asin(least(1, sqrt(abs(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )))) AS distance_km
    FROM located a JOIN located b ON b.actif AND b.id_station <> a.id_station
)
SELECT id_station,
    (row_number() OVER (PARTITION BY id_station ORDER BY round(distance_km * 1000), id_voisin))::INTEGER AS rang,
    id_voisin, distance_km
FROM pairs
QUALIFY rang <= 3
