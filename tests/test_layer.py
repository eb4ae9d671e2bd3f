"""Tables are replaced atomically and can be queried by name."""

import pytest
from pyspark.errors import ParseException

from gaugehouse.schemas import SUMMARY
from gaugehouse.sources.layer import Layer, MissingTableError
from gaugehouse.sources.layouts import BY_MONTH, months_between
from gaugehouse.sources.pointer import ConcurrentPublishError
from gaugehouse.sources.warehouse import LayerNames, Warehouse
from tests.small_star import SUMMARY_ROWS
from tests.support import inject_task_failure, to_sorted_tuples, table


@pytest.fixture
def layer(warehouse):
    return warehouse.star


def test_draft_changes_are_published_atomically(spark, layer):
    with layer.draft() as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", spark.range(2))
        assert draft.read("a").count() == 1
        with pytest.raises(MissingTableError):
            layer.read("a")
    reopened = Layer(spark.newSession(), layer.path)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)


def test_failed_write_rolls_back_entire_draft(spark, layer):
    layer.replace("a", spark.range(1))
    with pytest.raises(Exception, match="made to fail"), layer.draft() as draft:
        draft.replace("a", spark.range(5))
        draft.replace("b", inject_task_failure(spark.range(5)))
    assert list(layer.current().tables) == ["a"]
    assert layer.read("a").count() == 1


def test_reader_keeps_its_snapshot_after_table_is_replaced(spark, layer):
    layer.replace("a", spark.range(1))
    snapshot = layer.read("a")
    old_folders = layer.current().folders("a")
    layer.replace("a", spark.range(5))
    assert snapshot.count() == 1
    assert layer.unused_folders() == old_folders


def test_concurrent_writes_to_same_table_fail_on_later_publish(spark, layer):
    with pytest.raises(ConcurrentPublishError), layer.draft() as stale_draft:
        stale_draft.replace("a", spark.range(1))
        layer.replace("a", spark.range(2))
    assert layer.read("a").count() == 2


def test_concurrent_writes_to_different_tables_both_publish(spark, layer):
    layer.replace("old", spark.range(1))
    with layer.draft() as outer_draft, layer.draft() as inner_draft:
        outer_draft.replace("a", spark.range(1))
        outer_draft.drop("old")
        inner_draft.replace("b", spark.range(2))
        inner_draft.marks["progress"] = 7
    assert (sorted(layer.current().tables), layer.current().marks) == (
        ["a", "b"],
        {"progress": 7},
    )


def test_append_rejects_schema_mismatch(spark, layer):
    layer.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="do not fit"), layer.draft() as draft:
        draft.append("a", spark.range(1).toDF("other"))


def test_invalid_date_keys_share_one_partition(spark, layer):
    keys = [20240101, 20240131, 20240201, None, -1, 20241301, 2**40]
    layer.replace(
        "a",
        spark.createDataFrame([(key,) for key in keys], "date_key bigint"),
        BY_MONTH,
    )
    assert sorted(map(BY_MONTH.value_of, layer.current().folders("a"))) == [
        0,
        202401,
        202402,
    ]
    assert layer.current().read("a", months_between(20240201, 20240202)).count() == 5


def test_sql_reads_latest_release_using_configured_layer_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), LayerNames(presentation="gold"))
    statement = "SELECT count(*), max(date_key) FROM gold.weather_summary_daily;"
    warehouse.presentation.replace(SUMMARY, table(spark, SUMMARY, []))
    assert to_sorted_tuples(warehouse.sql(statement)) == [(0, None)]
    warehouse.presentation.replace(
        SUMMARY, table(spark, SUMMARY, SUMMARY_ROWS), BY_MONTH
    )
    assert to_sorted_tuples(warehouse.sql(statement)) == [(6, 20240203)]


def test_sql_rejects_non_query_statements(warehouse):
    with pytest.raises(ParseException):
        warehouse.sql("CREATE DATABASE uninvited")
    assert not warehouse.spark.catalog.databaseExists("uninvited")
