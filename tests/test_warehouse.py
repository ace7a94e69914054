"""Tests for table publishing, failed writes, partitions, schema evolution, catalog registration and scratch space."""

from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import assert_rows_equal
from tillhouse.errors import DataCheckError, TableError
from tillhouse.plans.tables import create_table_as
from tillhouse.session import run_concurrently
from tillhouse.sources.lineage import with_timestamp
from tillhouse.sources.lookups import literal_table, lookup_table
from tillhouse.sources.scratch import SHARED_FOLDER_SETTING, materialize, workspace
from tillhouse.sources.storage import Folder, Journal
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


@pytest.fixture
def things(spark):
    return lambda *rows: literal_table(spark, rows, "kind string, amount int")


def test_replace_updates_table_and_catalog_but_not_earlier_snapshots(
    spark, table, things
):
    initial_df = table.replace(things(("a", 1)), properties={"note": 1})
    table.register()
    table.replace(initial_df.withColumn("amount", col("amount") + 1))
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(spark.table(table.qualified_name), [("a", 2)])
    assert_rows_equal(initial_df, [("a", 1)])
    assert_rows_equal(table.read(version=1), [("a", 1)])
    assert table.properties == {}


def test_failed_write_preserves_previous_rows(spark, table):
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        assert_true(col("id") < 99, "disk on fire").isNull()
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    assert not table.exists()
    with pytest.raises(TableError, match="no table"):
        table.read()

    table.replace(spark.range(1))
    table.register()
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    assert_rows_equal(spark.table(table.qualified_name), [(0,)])


def test_rows_that_fail_validation_are_not_published(table, things):
    def failing_check(written_df):
        raise DataCheckError(f"saw {written_df.count()} rows")

    table.replace(things(("a", 1)))
    with pytest.raises(DataCheckError, match="saw 2 rows"):
        table.replace(things(("b", 2), ("c", 3)), check=failing_check)
    assert_rows_equal(table.read(), [("a", 1)])
    assert len(table.unused_folders()) == 1


def test_merge_schema_keeps_missing_columns_and_appends_new_ones(spark, table, things):
    table.replace(things(("old", 1)))
    table.register()
    stored_df = table.replace(
        literal_table(spark, [(True, "new")], "extra boolean, kind string"),
        merge_schema=True,
    )
    assert stored_df.dtypes == [
        ("kind", "string"),
        ("amount", "int"),
        ("extra", "boolean"),
    ]
    assert_rows_equal(spark.table(table.qualified_name), [("new", None, True)])
    with pytest.raises(TableError, match="cannot change its type"):
        table.replace(
            literal_table(spark, [("1",)], "amount string"), merge_schema=True
        )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table, things):
    other_rows = [("b,{c}/ d%", 2), (None, 3), ("", 4)]
    table.replace(
        things(("a", 1), ("gone", 0), *other_rows),
        partition_by="kind",
        properties={"kept": True},
    )
    assert_rows_equal(
        spark.table(table.register()), [("a", 1), ("gone", 0), *other_rows]
    )
    untouched_files = set(
        table.read(table.partitions_of(things(*other_rows))).inputFiles()
    )

    table.replace_partitions(
        things(("a", 5), ("new", 6)), ["a", "new", "gone"], properties={"added": True}
    )
    assert_rows_equal(table.read(), [("a", 5), ("new", 6), *other_rows])
    assert_rows_equal(
        spark.table(table.qualified_name), [("a", 5), ("new", 6), *other_rows]
    )
    assert len(untouched_files) == 2
    assert untouched_files < set(table.read().inputFiles())
    assert table.properties == {"kept": True, "added": True}
    assert table.unused_folders(keep_versions=2) == []
    assert sorted(
        folder.rpartition("=")[2] for folder in table.unused_folders(keep_versions=1)
    ) == ["a", "gone"]


def test_replace_partitions_rejects_rows_outside_target_partitions(table, things):
    table.replace(things(("a", 1), ("b", 2)), partition_by="kind")
    with pytest.raises(TableError, match="outside"):
        table.replace_partitions(things(("b", 3)), ["a"])
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_empty_table_preserves_schema(spark, table, things, partition_by):
    table.replace(things(), partition_by=partition_by)
    for stored_df in (table.read(), spark.table(table.register())):
        assert stored_df.dtypes == things().dtypes
        assert stored_df.isEmpty()


def test_other_namespace_discovers_tables_under_root_with_special_characters(
    spark, tmp_path, things
):
    root = f"{tmp_path}/the shop's data"
    table = Warehouse(spark, root, "first_look").table("gold", "things")
    table.replace(things(("a", 1), ("b", 2)), partition_by="kind")
    (discovered_table,) = Warehouse(spark, root, "second_look").tables()
    discovered_table.register()
    assert_rows_equal(spark.table("second_look_gold.things"), [("a", 1), ("b", 2)])


def test_namespace_must_be_plain_sql_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(spark, str(tmp_path), "two words")


def test_journal_finds_latest_record_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")
    for number in range(1, 19):
        assert journal.last_number() == number - 1
        journal.write(number, {"number": number})
    with pytest.raises(TableError, match="another job"):
        journal.write(18, {})
    assert journal.read(journal.last_number()) == {"number": 18}


def test_create_table_as_exposes_inputs_only_during_query(spark, table, things):
    query = "WITH kept AS (SELECT * FROM stock WHERE kind RLIKE '^.{1}$') SELECT sum(amount) AS all_of_it FROM kept;"
    assert_rows_equal(
        create_table_as(table, query, stock=things(("a", 1), ("b", 2), ("cc", 4))),
        [(3,)],
    )
    assert not spark.catalog.tableExists("stock")


def test_intermediate_results_use_shared_folder_and_workspace_deletes_only_its_own_files(
    spark,
):
    materialized_df = materialize(spark.range(3))
    with workspace(spark) as save:
        temp_files = save(spark.range(3)).inputFiles()
    shared_folder = Folder(
        spark,
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir(),
    )
    assert all(
        shared_folder.contains(Folder(spark, file))
        for file in [*temp_files, *materialized_df.inputFiles()]
    )
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)
    assert materialized_df.count() == 3


def test_lookup_table_flattens_nested_mapping(spark):
    lookup_df = lookup_table(
        spark,
        {"a": {"x": 1.0, "y": 2.0}, "b": {"x": 3.0}},
        "one string, two string, rate double",
    )
    assert_rows_equal(lookup_df, [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)])


def test_with_timestamp_uses_given_time(spark):
    timestamped_df = with_timestamp(
        spark.range(1), "at", datetime(2025, 1, 2, 3, tzinfo=timezone.utc)
    )
    assert_rows_equal(timestamped_df, [(0, datetime(2025, 1, 2, 3))])


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
