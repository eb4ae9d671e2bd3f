-- uses: latest_summary_per_location
SELECT location_key, date_key,
    printf('%.1f', avg_temp) || ' °C' AS avg_temp_label,
    printf('%.1f', max_temp) || ' °C' AS max_temp_label,
    printf('%.1f', total_rainfall) || ' mm' AS rainfall_label,
    printf('%.0f', rain_probability * 100) || ' %' AS rain_probability_label
FROM latest_summary_per_location
