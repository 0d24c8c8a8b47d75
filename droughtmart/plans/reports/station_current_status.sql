WITH latest AS (
    SELECT id_station, date_complete, (DATE '2024-09-15' - date_complete)::INTEGER AS anciennete,
        temperature_max, idhc_30j, jours_sans_pluie, score_risque,
        if(temperature_max > 40 OR idhc_30j > 100 OR score_risque > 75, 'URGENT', 'SURVEILLANCE') AS priorite
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps)
    WHERE date_complete <= DATE '2024-09-15'
    QUALIFY row_number() OVER (PARTITION BY id_station ORDER BY date_complete DESC, id_releve DESC) = 1
)
SELECT * FROM (SELECT id_station FROM dim_station) LEFT JOIN latest USING (id_station)
