-- uses: transform_staging_to_star
-- One fact per report, without the two keys whose numbers depend on the order of arrival.
SELECT DISTINCT * EXCLUDE (location_key, condition_key) FROM transform_staging_to_star
