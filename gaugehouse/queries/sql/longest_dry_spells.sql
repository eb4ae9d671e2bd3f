-- uses: location_days
WITH spells AS (
    SELECT location_key, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days
    FROM (
        SELECT *, obs_date - row_number() OVER (PARTITION BY location_key ORDER BY obs_date)::INT AS run
        FROM location_days
        WHERE NOT is_wet
    )
    GROUP BY location_key, run
)
SELECT *, count(*) OVER place AS spell_count, sum(days) OVER place::BIGINT AS dry_days
FROM spells
WINDOW place AS (PARTITION BY location_key)
QUALIFY row_number() OVER (place ORDER BY days DESC, start_date) = 1
