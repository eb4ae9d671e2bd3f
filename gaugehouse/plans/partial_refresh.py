"""Jobs that update the published summary without a full recompute.

Published files are immutable, so changes to the star schema are detected by comparing its folder list with a
snapshot from the previous run. The snapshot is published with the summary, and any other job that writes the
summary clears it. Without a usable snapshot, a job does a full rebuild. An empty star schema never empties the summary.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import timestamp_literal
from gaugehouse.operators.sizing import bounded_tasks, spread_in_order
from gaugehouse.operators.star import build_scored_facts
from gaugehouse.operators.summary import (
    build_daily_summary,
    merge_summary_totals,
    compute_summary_totals,
)
from gaugehouse.plans.merge import merge_into
from gaugehouse.plans.summary import SUMMARY_BASIS, read_scored_facts
from gaugehouse.schemas import AGGREGATE, CONDITIONS, DATES, FACTS, SUMMARY, SUMMARY_KEY
from gaugehouse.sources.layer import Release
from gaugehouse.sources.layouts import BY_MONTH, Slice, months_between
from gaugehouse.sources.warehouse import Warehouse

_SOURCE_TABLES = (FACTS, CONDITIONS, DATES)


def refresh_incrementally(
    warehouse: Warehouse, received_before: datetime | None = None
) -> None:
    """Merge unprocessed facts into the summary, optionally only those received before a cutoff.

    The summary stores the running totals for its means, and `last_batch`, the zero-based ID of the last batch
    to update each row. Only new folders and those left partly processed by an earlier cutoff are read.
    The refresh state is published with the table, so reruns and restarts are idempotent. Facts cannot be
    retracted from the totals, so corrections or deletions trigger a full rebuild; prefer
    `refresh_changed_months` for those.
    """
    star = warehouse.star.current()
    spark = warehouse.spark
    with bounded_tasks(spark), warehouse.runs.stage(
        AGGREGATE
    ) as run, warehouse.presentation.draft() as draft:
        state = draft.marks.get(SUMMARY_BASIS, {})
        if (
            "unfinished" in state
            and (changes := _StarChanges(star, state["folders"])).only_add_facts()
        ):
            batch_id, pending_folders, new_folders = (
                state["batch"] + 1,
                state["unfinished"],
                sorted(changes.added(FACTS)),
            )
        else:
            batch_id, pending_folders, new_folders = 0, [], star.folders(FACTS)
            draft.drop(SUMMARY)

        batch_df, received_at = star.read_folders(FACTS, new_folders), F.col(
            "received_at"
        )
        if pending_folders:
            watermark = datetime.fromisoformat(state["received_before"])
            batch_df = batch_df.unionByName(
                star.read_folders(FACTS, pending_folders).filter(
                    received_at >= timestamp_literal(watermark)
                )
            )
            received_before = received_before and max(received_before, watermark)
        state = {**_snapshot_source_folders(star), "batch": batch_id, "unfinished": []}
        if received_before:
            batch_df = batch_df.filter(received_at < timestamp_literal(received_before))
            state |= {
                "unfinished": pending_folders + new_folders,
                "received_before": received_before.isoformat(),
            }

        scored_df = build_scored_facts(
            batch_df, star.read(CONDITIONS), star.read(DATES)
        )
        totals_df = compute_summary_totals(scored_df, spread_in_order).withColumn(
            "last_batch", F.lit(batch_id)
        )
        run.records_loaded = merge_into(
            draft,
            SUMMARY,
            SUMMARY_KEY,
            totals_df,
            _merge_batches,
            BY_MONTH,
            gathered=True,
        )
        run.message = f"Merged the facts received before {received_before or 'now'}."
        draft.marks[SUMMARY_BASIS] = state
        if (
            batch_id == 0
            and not run.records_loaded
            and SUMMARY in warehouse.presentation.current()
        ):
            draft.discard()


def _merge_batches(parts: DataFrame) -> DataFrame:
    return merge_summary_totals(parts, F.max("last_batch").alias("last_batch"))


def refresh_changed_months(warehouse: Warehouse) -> None:
    """Recompute the months whose facts were added, replaced or deleted since the last run."""
    star = warehouse.star.current()
    spark = warehouse.spark
    with bounded_tasks(spark), warehouse.runs.stage(
        AGGREGATE
    ) as run, warehouse.presentation.draft() as draft:
        state = draft.marks.get(SUMMARY_BASIS, {})
        # An incrementally built summary may be missing the latest facts in unchanged folders, so rebuild it in full.
        months = (
            _StarChanges(star, state["folders"]).months()
            if state and "batch" not in state
            else None
        )
        summary_df = build_daily_summary(
            read_scored_facts(star, months), spread_in_order
        )
        draft.marks[SUMMARY_BASIS] = _snapshot_source_folders(star)
        if months is None:
            run.records_loaded = draft.replace(
                SUMMARY, summary_df, BY_MONTH, gathered=True
            )
            run.message = "Recomputed all months."
        elif months:
            run.records_loaded = draft.rewrite(
                SUMMARY, months, summary_df, gathered=True
            )
            run.message = f"Recomputed the months {sorted(months.values)}."
        if not draft.folders(SUMMARY):
            draft.discard()


def backfill(warehouse: Warehouse, first_date_key: int, last_date_key: int) -> None:
    """Recompute the summary for an inclusive date range, leaving all other rows unchanged.

    Only the month partitions that overlap the range are read and rewritten.
    """
    if first_date_key > last_date_key:
        raise ValueError(f"The range {first_date_key} to {last_date_key} is empty.")
    months = months_between(first_date_key, last_date_key)
    in_range = F.col("date_key").between(first_date_key, last_date_key)
    spark = warehouse.spark

    with bounded_tasks(spark), warehouse.runs.stage(
        AGGREGATE
    ) as run, warehouse.presentation.draft() as draft:
        recomputed_df = build_daily_summary(
            read_scored_facts(warehouse.star.current(), months).filter(in_range)
        )
        draft.marks.pop(SUMMARY_BASIS, None)
        draft.declare(SUMMARY, recomputed_df.schema)
        unchanged_df = draft.read(SUMMARY, months).filter(~in_range)
        run.records_loaded = draft.rewrite(
            SUMMARY, months, unchanged_df.unionByName(recomputed_df)
        )
        run.message = f"Backfilled {first_date_key} to {last_date_key}."


def _snapshot_source_folders(star: Release) -> dict[str, dict[str, list[str]]]:
    return {"folders": {table: star.folders(table) for table in _SOURCE_TABLES}}


@dataclass(frozen=True)
class _StarChanges:
    """Changes between the `star` release and `then`, an earlier snapshot of each table's folders."""

    star: Release
    then: dict[str, list[str]]

    def only_add_facts(self) -> bool:
        """Return whether the changes are append-only and existing facts still join to the same dimension rows."""
        if any(map(self._removed, _SOURCE_TABLES)):
            return False
        if not self.added(DATES):
            return True
        candidates_df = self.star.read_folders(
            FACTS, filter(self._months_of_new_days().covers, self.then[FACTS])
        )
        return candidates_df.join(
            self._added_rows(DATES), "date_key", "left_semi"
        ).isEmpty()

    def months(self) -> Slice | None:
        """Return the months to recompute, or None if a dimension was rewritten or facts lack month partitions."""
        months = set(map(BY_MONTH.value_of, self.added(FACTS) | self._removed(FACTS)))
        if None in months or self._removed(CONDITIONS) or self._removed(DATES):
            return None
        return Slice(BY_MONTH, self._months_of_new_days().values | months)

    def _months_of_new_days(self) -> Slice:
        # A new date row can match existing facts. A new condition cannot, since it gets an unused key.
        return BY_MONTH.touched_by(self._added_rows(DATES))

    def added(self, table: str) -> set[str]:
        """Return the folders added to `table` since the snapshot."""
        return set(self.star.folders(table)) - set(self.then[table])

    def _removed(self, table: str) -> set[str]:
        return set(self.then[table]) - set(self.star.folders(table))

    def _added_rows(self, table: str) -> DataFrame:
        return self.star.read_folders(table, self.added(table))
