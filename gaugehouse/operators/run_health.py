"""Pipeline health metrics and checks derived from the run log.

The log has only three stages, so a window or self-join keyed on stage would put a third of it into one task.
Comparisons with earlier and later runs use `ordered.with_running_aggregates` instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.dates import seconds_between
from gaugehouse.functions.ranks import nearest_rank
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.operators.ordered import with_running_aggregates
from gaugehouse.schemas import AGGREGATE, EXTRACT, FAILED, RUNNING, SUCCESS, TRANSFORM
from gaugehouse.session import checkpoint_dataframe


def _has_status(status: str) -> Column:
    return F.col("status") == status


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Compute run counts, failure rate, rows loaded, and mean and p95 duration per stage and start date.

    Duration metrics include only successful runs with a non-negative duration.
    """
    keys = ["process_name", "run_date"]
    succeeded = _has_status(SUCCESS)
    seconds = seconds_between(F.col("start_time"), F.col("end_time"))
    run_durations = runs.withColumns(
        {
            "run_date": F.col("start_time").cast("date"),
            "seconds": F.when(succeeded & (seconds >= 0), seconds),
        }
    )
    daily_metrics = run_durations.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(_has_status(FAILED)).alias("failed"),
        F.count_if(_has_status(RUNNING)).alias("still_running"),
        F.count_if(succeeded & (F.col("records_loaded") == 0)).alias("empty_runs"),
        F.avg(F.when(succeeded, 0).when(_has_status(FAILED), 1)).alias("failure_rate"),
        F.coalesce(F.sum(F.when(succeeded, F.col("records_loaded"))), F.lit(0)).alias(
            "records_loaded"
        ),
        F.avg("seconds").alias("mean_seconds"),
    )
    return daily_metrics.join(
        _duration_percentile(run_durations, keys, 95), keys, "left"
    )


def _duration_percentile(
    run_durations: DataFrame, keys: list[str], percentile: int
) -> DataFrame:
    histogram = run_durations.dropna(subset="seconds").groupBy(*keys, "seconds").count()
    ranked = with_running_aggregates(
        histogram, keys, ["seconds"], sums={"rank": F.col("count")}
    )
    target_ranks = histogram.groupBy(*keys).agg(
        nearest_rank(F.sum("count"), percentile).alias("wanted_rank")
    )
    return (
        ranked.join(target_ranks, keys)
        .filter(F.col("rank") >= F.col("wanted_rank"))
        .groupBy(*keys)
        .agg(F.min("seconds").alias(f"p{percentile}_seconds"))
    )


def find_run_recoveries(
    runs: DataFrame, abandoned_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return failed and abandoned runs, each with its stage's next successful run and the time to recovery.

    A run is abandoned if it has been running for longer than `abandoned_after`. The latest start time in the log
    is used as the current time, so the result is deterministic for a given log.
    """
    latest_start = runs.agg(F.max("start_time")).scalar()
    is_abandoned = _has_status(RUNNING) & (
        F.col("start_time") + abandoned_after < latest_start
    )
    relevant_runs = runs.select(
        "id",
        "process_name",
        F.when(_has_status(FAILED), "failed")
        .when(is_abandoned, "abandoned")
        .alias("trouble"),
        "start_time",
        _has_status(SUCCESS).alias("succeeded"),
    ).filter(F.col("trouble").isNotNull() | F.col("succeeded"))

    # Sort by descending start time with successes last on ties, so only strictly later successes match.
    with_next_success = with_running_aggregates(
        relevant_runs,
        ["process_name"],
        [F.desc("start_time"), "succeeded", "id"],
        minima={
            "next_success": F.when(F.col("succeeded"), F.struct("start_time", "id"))
        },
    )
    return with_next_success.filter(~F.col("succeeded")).select(
        "id",
        "process_name",
        "trouble",
        "start_time",
        F.col("next_success.id").alias("next_success_id"),
        seconds_between(F.col("start_time"), F.col("next_success.start_time")).alias(
            "recovery_seconds"
        ),
    )


def find_stale_aggregates(runs: DataFrame) -> DataFrame:
    """Return successful aggregate runs that used stale data because the preceding extract had not succeeded.

    `stale_seconds` is the age of the last successful extract when the aggregate started.
    """
    is_aggregate = (F.col("process_name") == AGGREGATE) & _has_status(SUCCESS)
    relevant_runs = runs.filter(
        is_aggregate | (F.col("process_name") == EXTRACT)
    ).select("id", "start_time", "status", is_aggregate.alias("is_aggregate"))
    extract_run = F.when(~F.col("is_aggregate"), F.struct("start_time", "id", "status"))
    with_last_extract = with_running_aggregates(
        relevant_runs,
        [],
        ["start_time", "is_aggregate", "id"],
        maxima={
            "last_extract": extract_run,
            "last_good": F.when(_has_status(SUCCESS), extract_run),
        },
    )
    return with_last_extract.filter(
        F.col("is_aggregate") & ~F.col("last_extract.status").eqNullSafe(SUCCESS)
    ).select(
        "id",
        "start_time",
        F.col("last_extract.id").alias("extract_id"),
        F.col("last_extract.status").alias("extract_status"),
        F.col("last_good.id").alias("last_good_extract_id"),
        seconds_between(F.col("last_good.start_time"), F.col("start_time")).alias(
            "stale_seconds"
        ),
    )


def group_runs_into_refreshes(
    runs: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return one row per extract run, with its downstream transform and aggregate runs.

    The `outcome` is `failed` if any of these runs failed, `complete` if all three succeeded, and otherwise
    `unfinished`. `seconds` is the end-to-end duration, or null if the last run has no end time.
    """
    links = checkpoint_dataframe(_match_downstream_runs(runs, max_gap))
    chains = runs.filter(F.col("process_name") == EXTRACT).select(
        "start_time", _run_struct().alias("first")
    )
    for upstream, downstream in (("first", "second"), ("second", "third")):
        # Give each terminated chain a unique join key to avoid skew on null keys.
        has_upstream = F.col(upstream).isNotNull().alias("goes_on")
        join_key = F.struct(
            F.coalesce(f"{upstream}.id", "first.id").alias("id"), has_upstream
        )
        chains = chains.withColumn("after", join_key).join(
            links.toDF("after", downstream), "after", "left"
        )

    chain = F.array_compact(F.array("first", "second", "third"))
    is_complete = chain["status"] == F.lit([SUCCESS] * 3)
    outcome = F.when(F.array_contains(chain["status"], FAILED), "failed").when(
        is_complete, "complete"
    )
    return chains.select(
        F.col("first.id").alias("extract_id"),
        F.col("second.id").alias("transform_id"),
        F.col("third.id").alias("aggregate_id"),
        "start_time",
        F.array_size(chain).cast("bigint").alias("runs"),
        outcome.otherwise("unfinished").alias("outcome"),
        seconds_between(F.col("start_time"), F.element_at(chain, -1)["end_time"]).alias(
            "seconds"
        ),
    )


def _run_struct() -> Column:
    return F.struct("id", "status", "end_time")


def _match_downstream_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match runs one-to-one with their downstream runs in the next stage.

    Each run matches the most recently ended upstream run that is still unmatched, unless that ended more than
    `max_gap` earlier. Runs with equal end times are matched in id order. This works like bracket matching:
    a start event closes the latest end event at the same nesting depth.
    """
    stage = F.col("process_name")
    is_end = F.col("step") == 1
    next_stage = F.when(stage == EXTRACT, TRANSFORM).when(stage == TRANSFORM, AGGREGATE)
    end_events = runs.select(next_stage, "end_time", F.lit(1), _run_struct())
    start_events = runs.filter(stage.isin(TRANSFORM, AGGREGATE)).select(
        stage, "start_time", F.lit(-1), _run_struct()
    )
    events = (
        end_events.union(start_events).toDF("stage", "moment", "step", "run").dropna()
    )

    sort_order = [
        "moment",
        F.desc("step"),
        F.when(is_end, F.bitwise_not("run.id")).otherwise(F.col("run.id")),
    ]
    with_depth = with_running_aggregates(
        events, ["stage"], sort_order, sums={"depth": F.col("step")}
    )
    with_depth = with_depth.withColumn("depth", F.col("depth") - is_end.cast("int"))
    matched = with_running_aggregates(
        with_depth,
        ["stage", "depth"],
        sort_order,
        maxima={"end": F.when(is_end, F.struct("moment", "run.id"))},
    )
    within_gap = matched.filter(
        ~is_end & (F.col("moment") <= F.col("end.moment") + max_gap)
    )
    return within_gap.select(F.struct("end.id", F.lit(True).alias("goes_on")), "run")


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlap others in the same stage, with the overlap count. End times are exclusive.

    Uses a sweep line to avoid a self-join. A run's count is the number of runs that started before its end,
    minus those that had ended by its start, minus the run itself.
    """
    run_columns = ("id", "process_name", "start_time", "end_time")
    is_start = F.col("opens")
    events = (
        runs.filter(F.col("end_time") > F.col("start_time"))
        .select(*run_columns, F.explode(F.lit([False, True])).alias("opens"))
        .withColumn(
            "moment", F.when(is_start, F.col("start_time")).otherwise(F.col("end_time"))
        )
    )
    running_counts = with_running_aggregates(
        events,
        ["process_name"],
        ["moment", "opens", "id"],
        sums={"started": is_start.cast("int"), "ended": (~is_start).cast("int")},
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("started"))) - 1
    )
    return (
        running_counts.groupBy(*run_columns)
        .agg(overlap_count.alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )


def reconcile_load_counts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each load's logged row count with its actual fact count and report the result as `verdict`."""
    loads = runs.filter(F.col("process_name") == TRANSFORM).select(
        F.col("id").alias("load_id"), "status", "records_loaded"
    )
    verdict = (
        F.when(F.col("status").isNull(), "unlogged")
        .when(~_has_status(SUCCESS) & (F.col("fact_rows") > 0), "leftover")
        .when(
            _has_status(SUCCESS)
            & ~F.col("records_loaded").eqNullSafe(F.col("fact_rows")),
            "count_differs",
        )
        .otherwise("ok")
    )
    fact_counts = facts.groupBy("load_id").agg(F.count("*").alias("fact_rows"))
    return (
        loads.join(fact_counts, "load_id", "full")
        .fillna(0, ["fact_rows"])
        .withColumn("verdict", verdict)
    )


def find_volume_anomalies(
    runs: DataFrame,
    tolerance: float = 1.5,
    tail_percent: int = 5,
    lookback_days: int = 28,
    min_runs: int = 10,
) -> DataFrame:
    """Return successful runs whose row count is outside the stage's baseline by more than a factor of `tolerance`.

    A truncated source loads without error and then overwrites whole tables, so only its row count reveals it.
    The baseline range, `usual_low` to `usual_high`, comes from the stage's successful runs in the preceding
    `lookback_days` and requires at least `min_runs`. Each tail is trimmed by `tail_percent`, and by at least one run.
    A halved or doubled count is therefore flagged for a stable stage, but may be accepted for a volatile one.
    """
    loads = runs.filter(
        _has_status(SUCCESS) & F.col("records_loaded").isNotNull()
    ).withColumn("day", F.unix_date(F.col("start_time").cast("date")))
    row_count = F.col("records_loaded")
    low = F.col("usual_low")
    high = F.col("usual_high")
    verdict = F.when(row_count * tolerance < low, "too_few").when(
        row_count > high * tolerance, "too_many"
    )
    return (
        lookup_join(
            loads,
            checkpoint_dataframe(
                _compute_baseline_ranges(loads, tail_percent, lookback_days, min_runs)
            ),
            ["process_name", "day"],
        )
        .select(
            "id",
            "process_name",
            "start_time",
            row_count,
            low,
            high,
            verdict.alias("verdict"),
        )
        .filter(F.col("verdict").isNotNull())
    )


def _compute_baseline_ranges(
    loads: DataFrame, tail_percent: int, lookback_days: int, min_runs: int
) -> DataFrame:
    """Compute the baseline range per stage and day, binning row counts by digit count and first two digits.

    Only whole bins are trimmed. There are fewer than 2,000 bins, so group sizes stay bounded as runs accumulate.
    """
    digits = F.greatest("records_loaded", F.lit(0)).cast("string")
    count_bin = (F.length(digits) * 100 + F.substring(digits, 1, 2).cast("int")).alias(
        "bin"
    )
    stage_day_window = Window.partitionBy("process_name", "day")
    total_runs = F.sum("runs").over(stage_day_window)
    tail_size = F.greatest(total_runs * tail_percent / 100, F.lit(1))
    cumulative_asc, cumulative_desc = (
        F.sum("runs").over(stage_day_window.orderBy(order("bin")))
        for order in (F.asc, F.desc)
    )
    return (
        loads.groupBy("process_name", "day", count_bin)
        .agg(
            F.count("*").alias("runs"),
            F.min("records_loaded").alias("low"),
            F.max("records_loaded").alias("high"),
        )
        .withColumn(
            "day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + lookback_days))
        )
        .groupBy("process_name", "day", "bin")
        .agg(
            F.sum("runs").alias("runs"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumn(
            "is_usual",
            (total_runs >= min_runs)
            & (F.least(cumulative_asc, cumulative_desc) > tail_size),
        )
        .filter("is_usual")
        .groupBy("process_name", "day")
        .agg(F.min("low").alias("usual_low"), F.max("high").alias("usual_high"))
    )
