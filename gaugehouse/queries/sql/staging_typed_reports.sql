-- uses: staged_text_values
SELECT d.day AS obs_date, r.location,
    a.number AS min_temp, b.number AS max_temp, h.number AS humidity9am, i.number AS humidity3pm, p.number AS rainfall,
    r.wind_gust_dir, coalesce(r.rain_tomorrow, 'Unknown') AS rain_tomorrow, r.report_id, r.received_at
FROM weather_raw r
LEFT JOIN staged_text_values d ON d.text = r.obs_date
LEFT JOIN staged_text_values a ON a.text = r.min_temp
LEFT JOIN staged_text_values b ON b.text = r.max_temp
LEFT JOIN staged_text_values h ON h.text = r.humidity9am
LEFT JOIN staged_text_values i ON i.text = r.humidity3pm
LEFT JOIN staged_text_values p ON p.text = r.rainfall
