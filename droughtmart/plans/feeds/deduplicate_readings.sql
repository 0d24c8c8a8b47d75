SELECT *, count(*) OVER instant AS nb_copies,
    count(DISTINCT [temp_c, hum_pct, wind_speed]::VARCHAR) OVER instant > 1 AS conflit
FROM releves_meteo
WHERE st_id IS NOT NULL AND horodatage IS NOT NULL
WINDOW instant AS (PARTITION BY st_id, horodatage)
QUALIFY row_number() OVER (instant ORDER BY recu_le DESC, temp_c DESC, hum_pct DESC, wind_speed DESC) = 1
