-- uses: location_histories
SELECT * EXCLUDE (position, is_latest) FROM location_histories WHERE is_latest
