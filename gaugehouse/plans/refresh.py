"""Full refresh: stage the CSV files, load the star schema and publish the summary."""

from collections.abc import Mapping
from dataclasses import dataclass

from gaugehouse.operators.csv_lines import Header
from gaugehouse.plans.facts import transform
from gaugehouse.plans.staging import extract
from gaugehouse.plans.summary import aggregate
from gaugehouse.schemas import REPORT_FIELDS
from gaugehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshCounts:
    """Number of rows written by each stage."""

    staged: int
    facts: int
    summary: int


def run_full_refresh(
    warehouse: Warehouse,
    source_path: str,
    header: Header | None = None,
    column_map: Mapping[str, str] | None = None,
) -> RefreshCounts:
    """Run extract, transform and aggregate in order, each on the previous stage's published output.

    Each file is parsed with its own header unless a shared `header` is given.
    A failing stage is logged and raises, so later stages never run on stale data. Every stage
    replaces its tables atomically, so an interrupted refresh is safe to rerun.
    """
    return RefreshCounts(
        staged=extract(
            warehouse,
            source_path,
            header,
            expected=(*REPORT_FIELDS, *(column_map or ())),
        ),
        facts=transform(warehouse, column_map),
        summary=aggregate(warehouse),
    )
