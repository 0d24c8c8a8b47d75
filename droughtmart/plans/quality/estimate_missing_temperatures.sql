WITH estimated AS (
    SELECT id_releve, temperature_max,
        coalesce(temperature_moy, round(temperature_max - 3, 1))::DECIMAL(5, 2) AS temperature_moy,
        coalesce(temperature_min, round(temperature_max - 8, 1))::DECIMAL(5, 2) AS temperature_min
    FROM fait_releves_climatiques f
    WHERE temperature_max BETWEEN -50 AND 60 AND (f.temperature_moy IS NULL OR f.temperature_min IS NULL)
)
SELECT *, temperature_min >= -50 AND temperature_moy BETWEEN temperature_min AND temperature_max AS coherent
FROM estimated
