-- uses: location_histories
SELECT * FROM location_histories WHERE location_key = (SELECT min(location_key) FROM location_histories)
