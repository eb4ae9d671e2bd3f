-- uses: location_histories
SELECT location_key, position, date_key, min_temp, avg_temp, max_temp FROM location_histories
