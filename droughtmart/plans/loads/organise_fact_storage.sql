WITH facts AS (FROM fait_releves_climatiques)
SELECT 'station' AS lecture, * FROM facts WHERE id_station = (SELECT min(id_station) FROM dim_station)
UNION ALL
SELECT 'date', * FROM facts WHERE id_temps IN (SELECT id_temps FROM dim_temps WHERE date_complete = '2024-09-15')
UNION ALL SELECT 'region', * FROM facts WHERE id_region = (SELECT min(id_region) FROM dim_region)
UNION ALL SELECT 'heat', * FROM facts WHERE temperature_max > 40
UNION ALL SELECT 'deficit', * FROM facts WHERE idhc_30j > 100
UNION ALL SELECT 'risk', * FROM facts WHERE score_risque > 75
UNION ALL SELECT 'all', * FROM facts
