"""Heavy-rain alerts that late-arriving facts can create, update or retract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import date_key
from gaugehouse.operators.lookup import broadcast_if_small
from gaugehouse.operators.rain import (
    HEAVY_RAIN_MM,
    WINDOW_DAYS,
    add_daily_rain,
    aggregate_daily_rain,
    find_heavy_rain_windows,
    explode_sliding_windows,
)
from gaugehouse.operators.star import observations
from gaugehouse.plans.merge import merge_into, revise_keys
from gaugehouse.session import checkpoint_dataframe
from gaugehouse.sources.layouts import BY_MONTH
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import MicroBatch, StreamingLoad

DAILY_RAIN = "rain_daily"
ALERTS = "heavy_rain_alerts"
_DAY_KEY = ["date_key", "location_key"]
_WINDOW_KEY = ["window_start", "location_key"]


def alert_load(
    warehouse: Warehouse,
    facts: DataFrame,
    dates: DataFrame,
    threshold_mm: float = HEAVY_RAIN_MM,
) -> StreamingLoad:
    """Maintain `heavy_rain_alerts`: one row per location and three-day window that reaches the threshold.

    Each batch is merged into `rain_daily`. A window is re-evaluated only if it contains one of the batch's dates and
    overlaps the batch's date range for its location. Both tables are committed atomically.
    """

    def process_batch(batch: MicroBatch) -> int:
        draft = batch.draft
        batch_rain_df = checkpoint_dataframe(
            aggregate_daily_rain(observations(batch.rows, dates), batch.spread_in_order)
        )
        merge_into(
            draft,
            DAILY_RAIN,
            _DAY_KEY,
            batch_rain_df,
            add_daily_rain,
            BY_MONTH,
            gathered=True,
        )

        # These hold one row per location or per day, regardless of the number of facts.
        date_bounds = F.min("obs_date").alias("first_day"), F.max("obs_date").alias(
            "last_day"
        )
        date_ranges_df = broadcast_if_small(
            checkpoint_dataframe(
                batch_rain_df.groupBy("location_key").agg(*date_bounds)
            )
        )
        windows_df = checkpoint_dataframe(
            explode_sliding_windows(batch_rain_df.select("obs_date").distinct())
        )
        date_keys_df = _get_window_date_keys(windows_df)

        def filter_affected_alerts(df: DataFrame) -> DataFrame:
            affected_df = df.join(F.broadcast(windows_df), "window_start", "left_semi")
            return _filter_near_spans(
                date_ranges_df, affected_df, "window_start", days_after=0
            ).select(*df.columns)

        daily_rain_df = draft.read(DAILY_RAIN, BY_MONTH.touched_by(date_keys_df)).join(
            F.broadcast(date_keys_df), "date_key", "left_semi"
        )
        alerts_df = filter_affected_alerts(
            find_heavy_rain_windows(
                _filter_near_spans(
                    date_ranges_df,
                    daily_rain_df,
                    "obs_date",
                    days_after=WINDOW_DAYS - 1,
                ),
                threshold_mm,
            )
        )
        draft.declare(ALERTS, alerts_df.schema)
        return revise_keys(
            draft,
            ALERTS,
            _WINDOW_KEY,
            filter_affected_alerts(draft.read(ALERTS)),
            lambda _: alerts_df,
        )

    return StreamingLoad(
        "rain_alerts", facts, warehouse.presentation, warehouse.runs, process_batch
    )


def _get_window_date_keys(windows_df: DataFrame) -> DataFrame:
    days_df = windows_df.withColumn(
        "day", F.explode(F.sequence("window_start", "window_end"))
    )
    return days_df.select(date_key(F.col("day")).alias("date_key")).distinct()


def _filter_near_spans(
    date_ranges_df: DataFrame, df: DataFrame, date_col: str, days_after: int
) -> DataFrame:
    """Keep rows from `WINDOW_DAYS - 1` days before their location's date range through `days_after` days after it."""
    in_range = (F.datediff("first_day", date_col) < WINDOW_DAYS) & (
        F.datediff(date_col, "last_day") <= days_after
    )
    return df.join(date_ranges_df, "location_key").filter(in_range).select(*df.columns)
