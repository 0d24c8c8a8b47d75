SELECT zone_geo, 'sans_region' AS probleme, count(DISTINCT id_station) AS nb_stations, count(id_releve) AS nb_faits
FROM dim_station ANTI JOIN dim_region USING (zone_geo) LEFT JOIN fait_releves_climatiques USING (id_station)
GROUP BY zone_geo
UNION
SELECT zone_geo, 'sans_station', 0, 0 FROM dim_region ANTI JOIN dim_station USING (zone_geo)
