"""Statistical models fitted to the fact tables: forecasts, imputation, zones and trends."""
