-- uses: location_days
-- The days that a forecast is made for: those from 2024 on that have a high, as does the day before.
SELECT today.location_key, today.obs_date, today.high AS actual_high, yesterday.high AS previous_high
FROM location_days today
JOIN location_days yesterday ON yesterday.location_key = today.location_key AND yesterday.obs_date = today.obs_date - 1
WHERE today.obs_date >= DATE '2024-01-01' AND today.high IS NOT NULL AND yesterday.high IS NOT NULL
