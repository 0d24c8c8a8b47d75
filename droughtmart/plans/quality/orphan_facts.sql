SELECT id_releve, 'id_temps' AS column_name, id_temps AS id_manquant
FROM fait_releves_climatiques ANTI JOIN dim_temps USING (id_temps)
UNION ALL
SELECT id_releve, 'id_station', id_station FROM fait_releves_climatiques ANTI JOIN dim_station USING (id_station)
UNION ALL
SELECT id_releve, 'id_region', id_region FROM fait_releves_climatiques ANTI JOIN dim_region USING (id_region)
UNION ALL
SELECT id_releve, 'id_alerte', id_alerte FROM fait_releves_climatiques ANTI JOIN dim_alerte USING (id_alerte)
WHERE id_alerte IS NOT NULL
