-- uses: facts_with_matches
SELECT
    if(location_key IS NULL, 'missing', ['unknown', 'ok', 'repeated'][least(locations, 2) + 1]) AS location_state,
    if(date_key IS NULL, 'missing', ['unknown', 'ok', 'repeated'][least(dates, 2) + 1]) AS date_state,
    if(condition_key IS NULL, 'missing', ['unknown', 'ok', 'repeated'][least(conditions, 2) + 1]) AS condition_state,
    count(*) AS fact_rows, sum(dates * conditions)::BIGINT AS joined_rows, sum(rainfall) AS rainfall
FROM facts_with_matches
GROUP BY ALL
