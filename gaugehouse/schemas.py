"""Names and declared schemas of the warehouse tables."""

CSV_LINES = "weather_csv_lines"
RAW = "weather_raw"
FACTS = "fact_weather"
DATES = "dim_date"
LOCATIONS = "dim_location"
SITES = "location_sites"
CONDITIONS = "dim_weather_condition"
SUMMARY = "weather_summary_daily"
RUNS = "etl_log"
RUN_EVENTS = "etl_log_events"

STAR_TABLES = (FACTS, LOCATIONS, CONDITIONS, DATES)

MEASURES = ("min_temp", "max_temp", "humidity9am", "humidity3pm", "rainfall")
REPORT_FIELDS = ("obs_date", "location", *MEASURES, "wind_gust_dir", "rain_tomorrow")

SUMMARY_KEY = ("date_key", "location_key", "dominant_wind_dir")
SUMMARY_COLUMNS = (
    "location_key",
    "date_key",
    "avg_temp",
    "max_temp",
    "min_temp",
    "avg_humidity",
    "total_rainfall",
    "dominant_wind_dir",
    "rain_probability",
)

# Stage names and statuses as stored in the run log.
EXTRACT = "extract"
TRANSFORM = "transform"
AGGREGATE = "aggregate_presentation"
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"


def _format_columns_ddl(column_names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in column_names)


SCHEMAS = {
    CSV_LINES: "line_id bigint, file_name string, line string",
    RAW: f"report_id bigint, {_format_columns_ddl(REPORT_FIELDS, 'string')}, received_at timestamp_ntz",
    FACTS: (
        f"location_key bigint, date_key bigint, condition_key bigint, {_format_columns_ddl(MEASURES, 'double')}, "
        "load_id bigint, received_at timestamp_ntz"
    ),
    DATES: "date_key bigint, obs_date date",
    LOCATIONS: "location_key bigint, location string",
    SITES: "location_key bigint, region string, latitude double, longitude double",
    CONDITIONS: "condition_key bigint, wind_gust_dir string, rain_tomorrow string",
    SUMMARY: (
        "location_key bigint, date_key bigint, avg_temp double, max_temp double, min_temp double, "
        "avg_humidity double, total_rainfall double, dominant_wind_dir string, rain_probability double"
    ),
    RUNS: (
        "id bigint, process_name string, status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, records_loaded bigint, message string"
    ),
    RUN_EVENTS: (
        "id bigint, process_name string, status string, event_time timestamp_ntz, "
        "records_loaded bigint, message string"
    ),
}
