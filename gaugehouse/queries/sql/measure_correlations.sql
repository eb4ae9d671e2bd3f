WITH readings AS (
    SELECT fact, location_key, unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['min_temp', 'max_temp', 'humidity9am', 'humidity3pm', 'rainfall']) AS measure,
        unnest([min_temp, max_temp, humidity9am, humidity3pm, rainfall]) AS value
    FROM (SELECT *, row_number() OVER () AS fact FROM fact_weather WHERE location_key IS NOT NULL)
)
SELECT a.location_key, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS pair_rows,
    CASE WHEN pair_rows >= 3
        AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
    THEN corr(a.value, b.value) END AS correlation
FROM readings a JOIN readings b ON a.fact = b.fact AND a.place < b.place
GROUP BY a.location_key, a.measure, b.measure
