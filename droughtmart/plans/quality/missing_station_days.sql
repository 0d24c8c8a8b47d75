WITH loaded AS (
    SELECT id_station, date_complete FROM fait_releves_climatiques JOIN dim_temps USING (id_temps)
), expected AS (
    SELECT DISTINCT id_station, date_complete, zone_geo
    FROM dim_station JOIN dim_temps ON date_complete >= coalesce(date_installation, date_complete)
    WHERE coalesce(actif, true)
        AND date_complete BETWEEN (SELECT min(date_complete) FROM loaded) AND (SELECT max(date_complete) FROM loaded)
)
SELECT * FROM expected ANTI JOIN loaded USING (id_station, date_complete)
