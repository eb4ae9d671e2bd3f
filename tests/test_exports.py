"""Round-trip tests for warehouse exports to files and database tables."""

import pytest

from gaugehouse.plans.exports import export_by_year, export_json
from gaugehouse.plans.repairs import roll_back_failed_loads
from gaugehouse.plans.summary import aggregate, read_summary
from gaugehouse.schemas import SCHEMAS, SUMMARY
from gaugehouse.sources.json_lines import read_json_lines
from gaugehouse.sources.pointer import OutputFolder
from tests.small_star import SUMMARY_ROWS, TABLES
from tests.support import inject_task_failure, to_sorted_tuples, table

EDGE_CASE_ROWS = [
    (2**63 - 1, 20240101, 0.1 + 0.2, None, None, None, None, "", 0.5),
    (None, 20240102, None, 1e-7, None, None, None, "n ", 0.0),
    (-5, None, None, None, -1e21, None, None, '風"\\\n', 1.0),
    (2, 20240501, -0.5, None, None, None, 1e300, " ", 0.25),
    (3, 20240801, None, None, None, 1 / 3, None, "null", 0.75),
    (1, 20241231, None, None, None, None, None, None, 0.33333),
]


def test_json_export_replaces_previous_export_only_on_success(spark, tmp_path):
    export_json(table(spark, SUMMARY, SUMMARY_ROWS), str(tmp_path))
    export_json(table(spark, SUMMARY, EDGE_CASE_ROWS), str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        export_json(inject_task_failure(spark.range(3)), str(tmp_path))
    exported_df = read_json_lines(
        spark, OutputFolder(spark, str(tmp_path)).current(), SCHEMAS[SUMMARY]
    )
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(
        (*row, 9) for row in EDGE_CASE_ROWS
    )


def test_exported_year_partition_is_readable_independently(spark, tmp_path):
    export_dir = export_by_year(spark.range(2022, 2025).toDF("obs_year"), str(tmp_path))
    assert to_sorted_tuples(spark.read.parquet(f"{export_dir}/year=2023")) == [(2023,)]
