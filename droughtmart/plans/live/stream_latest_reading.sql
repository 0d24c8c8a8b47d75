SELECT * FROM releves_meteo
WHERE st_id IS NOT NULL AND horodatage IS NOT NULL AND temp_c BETWEEN -50 AND 60
QUALIFY row_number() OVER (
    PARTITION BY st_id ORDER BY horodatage DESC, recu_le DESC, temp_c DESC, hum_pct DESC, wind_speed DESC
) = 1
