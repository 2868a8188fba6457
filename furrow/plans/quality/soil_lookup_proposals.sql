WITH known AS (
    SELECT * FROM target_districts JOIN soil_lookup USING (district)
),
types AS (
    SELECT state_name, soil_type FROM known WHERE soil_type <> '' GROUP BY state_name, soil_type
    QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY count(*) DESC, soil_type) = 1
),
balances AS (
    SELECT state_name, nutrient_balance FROM known WHERE nutrient_balance <> '' GROUP BY state_name, nutrient_balance
    QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY count(*) DESC, nutrient_balance) = 1
),
states AS (
    SELECT state_name, count(*) AS known_districts, round(median(n))::BIGINT AS n, round(median(p))::BIGINT AS p,
           round(median(k))::BIGINT AS k, median(ph) FILTER (isfinite(ph)) AS ph
    FROM known GROUP BY state_name
)
SELECT district, soil_type, n, p, k, ph, nutrient_balance, state_name, coalesce(known_districts, 0) AS known_districts
FROM target_districts
LEFT JOIN states USING (state_name) LEFT JOIN types USING (state_name) LEFT JOIN balances USING (state_name)
WHERE district NOT IN (SELECT district FROM soil_lookup)
