-- uses: staging_latest_reports
SELECT * EXCLUDE (versions) FROM staging_latest_reports
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY location)
