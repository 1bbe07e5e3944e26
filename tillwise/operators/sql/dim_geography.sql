, g AS (SELECT DISTINCT country, region, state, city, postal_code FROM clean)
SELECT CAST(row_number() OVER (ORDER BY region NULLS FIRST, state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST) AS BIGINT) AS geography_key,
  country, region, state, city, postal_code FROM g
