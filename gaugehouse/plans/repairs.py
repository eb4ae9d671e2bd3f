"""Jobs that repair problems left in the star schema by earlier loads.

Each job is idempotent and logs the number of rows it rewrote.
"""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators import cleaning
from gaugehouse.operators.lookup import fits_broadcast, lookup_join
from gaugehouse.operators.sizing import bounded_tasks
from gaugehouse.schemas import CONDITIONS, DATES, FACTS, LOCATIONS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.layer import Draft
from gaugehouse.sources.layouts import ALL_MONTHS, BY_MONTH, Slice
from gaugehouse.sources.warehouse import Warehouse

_PLACEHOLDER_BUILDERS = {
    LOCATIONS: cleaning.placeholder_locations,
    CONDITIONS: cleaning.placeholder_conditions,
    DATES: cleaning.recovered_dates,
}


def roll_back_failed_loads(warehouse: Warehouse, runs_df: DataFrame) -> None:
    """Delete facts from loads marked `failed` in the run log `runs_df`. Only affected months are rewritten."""
    failed_loads_df = cleaning.failed_loads(runs_df)
    with bounded_tasks(warehouse.spark), warehouse.runs.stage(
        "rollback"
    ) as run, warehouse.star.draft() as draft:
        months = BY_MONTH.touched_by(
            lookup_join(draft.read(FACTS), failed_loads_df, ["load_id"]).filter(
                "failed"
            )
        )
        if months:
            valid_df = lookup_join(
                draft.read(FACTS, months), failed_loads_df, ["load_id"]
            ).filter(F.col("failed").isNull())
            run.records_loaded = draft.rewrite(
                FACTS,
                months,
                valid_df.drop("failed"),
                gathered=fits_broadcast(failed_loads_df),
            )
        run.message = f"Rewrote the months {sorted(months.values)}."


def deduplicate_facts(
    warehouse: Warehouse, runs_df: DataFrame, months: Slice = ALL_MONTHS
) -> None:
    """Remove duplicate facts in the given months, so rainfall is not double-counted.

    Duplicates from loads marked `failed` in `runs_df` are dropped first, so this can run before or after a rollback.
    """
    with warehouse.runs.stage("remove_copies") as run, warehouse.star.draft() as draft:
        run.records_loaded = draft.rewrite(
            FACTS, months, cleaning.without_copies(draft.read(FACTS, months), runs_df)
        )


def repair_dimension_keys(warehouse: Warehouse) -> None:
    """Ensure every foreign key has exactly one dimension row, so joins neither drop nor duplicate facts.

    Facts are not rewritten. Null keys and date keys that are not valid dates get no dimension row.
    """
    with warehouse.runs.stage("adopt_keys") as run, warehouse.star.draft() as draft:
        facts_df = draft.read(FACTS)
        writes = []
        for table, build_placeholders in _PLACEHOLDER_BUILDERS.items():
            dim_df = draft.read(table)
            writes.append(
                partial(
                    draft.replace,
                    table,
                    dim_df.unionByName(build_placeholders(facts_df, dim_df)).distinct(),
                )
            )
        run.records_loaded = sum(run_concurrently(warehouse.spark, *writes))


def compact(warehouse: Warehouse) -> None:
    """Compact the small files left by batch loads into one folder per table, or per month if partitioned by month."""
    with warehouse.runs.stage("compact") as run:
        for layer in (warehouse.star, warehouse.presentation, warehouse.log):
            with layer.draft() as draft:
                run.records_loaded += sum(
                    _compact_table(draft, table) for table in list(draft.tables)
                )


def _compact_table(draft: Draft, table: str) -> int:
    folder_counts = Counter(map(BY_MONTH.value_of, draft.folders(table)))
    if set(folder_counts) == {None}:
        return (
            draft.replace(table, draft.read(table).hint("rebalance"))
            if folder_counts[None] > 1
            else 0
        )
    fragmented_months = Slice(
        BY_MONTH,
        frozenset(month for month, count in folder_counts.items() if count > 1),
    )
    return (
        draft.rewrite(table, fragmented_months, draft.read(table, fragmented_months))
        if fragmented_months
        else 0
    )
