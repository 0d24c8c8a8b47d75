WITH arrivals AS (
    SELECT st_id AS id_station, horodatage::DATE AS date_complete,
        dense_rank() OVER (ORDER BY date_trunc('month', recu_le)) AS lot
    FROM releves_meteo
    WHERE recu_le IS NOT NULL
), offers AS (
    FROM arrivals
    UNION ALL
    SELECT id_station, date_complete, (SELECT coalesce(max(lot), 0) + 1 FROM arrivals)
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps)
), days AS (
    SELECT id_station, date_complete, min(lot)::INT AS premier_lot, max(lot)::INT AS dernier_lot,
        min(min(lot)) OVER (PARTITION BY date_complete) AS lot_date
    FROM offers SEMI JOIN dim_station USING (id_station)
    WHERE year(date_complete) BETWEEN 2000 AND 2100
    GROUP BY id_station, date_complete
)
SELECT id_station, date_complete,
    dense_rank() OVER (ORDER BY lot_date, date_complete) AS id_temps,
    row_number() OVER (ORDER BY premier_lot, date_complete, id_station) AS id_releve,
    premier_lot, dernier_lot
FROM days
