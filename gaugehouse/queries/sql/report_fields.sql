SELECT column_name, position::INT AS position
FROM unnest([
    'obs_date', 'location', 'min_temp', 'max_temp', 'humidity9am', 'humidity3pm', 'rainfall',
    'wind_gust_dir', 'rain_tomorrow'
]) WITH ORDINALITY AS t(column_name, position)
