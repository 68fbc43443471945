from __future__ import annotations

from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.errors import KeyViolation, SchemaError
from fareloom.folders import Folder
from fareloom.runtime import create_local_dataframe
from fareloom.sources.catalog import (
    CatalogKeyedTable,
    CatalogLog,
    append_to_catalog,
    scratch_database,
)
from fareloom.sources.readers import read_source
from fareloom.sources.tables import Batch, KeyedTable, Table
from tests.support import assert_same_rows


def make_failing_df(spark):
    """Rows of which one task fails after others have written theirs."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "int(if(id < 99, id, raise_error('lost'))) AS a"
    )


def test_sources_are_folders_or_catalog_names(spark, tmp_path):
    rows = create_local_dataframe(
        spark,
        [("unused", nan, 1), ("unused", 2.0, None)],
        "note string, x double, a int",
    )
    rows.write.parquet(str(tmp_path / "rows"))
    rows.createOrReplaceTempView("named_rows")
    for source in (str(tmp_path / "rows"), "named_rows"):
        assert_same_rows(
            read_source(spark, source, StructType.fromDDL("a int, x double")),
            [(1, None), (None, 2.0)],
        )


def test_absent_and_wrongly_typed_columns_are_named(spark):
    spark.range(1).createOrReplaceTempView("ids")
    with pytest.raises(SchemaError, match="id is bigint, not int; fare is absent"):
        read_source(spark, "ids", StructType.fromDDL("id int, fare double"))


@pytest.mark.parametrize(
    ("later", "problem"), [("a int", "x is absent"), ("a int, x string", "x is string")]
)
def test_every_file_of_a_folder_must_match(spark, tmp_path, later, problem):
    source = tmp_path / "source folder"
    schema = StructType.fromDDL("a int, x double")
    source.mkdir()
    pq.write_table(to_arrow_schema(schema).empty_table(), source / "1.parquet")
    pq.write_table(to_arrow_schema(schema).empty_table(), source / "2.parquet")
    assert read_source(spark, str(source), schema).isEmpty()
    pq.write_table(
        to_arrow_schema(StructType.fromDDL(later)).empty_table(), source / "3.parquet"
    )
    with pytest.raises(
        SchemaError, match=f"3.parquet does not match its schema: {problem}"
    ):
        read_source(spark, str(source), schema)


def test_zoned_timestamps_are_read_as_wall_clock_times(spark):
    spark.sql("SELECT TIMESTAMP '2024-01-01 10:00:00' AS t").createOrReplaceTempView(
        "zoned"
    )
    rows = read_source(spark, "zoned", StructType.fromDDL("t timestamp_ntz"))
    assert rows.dtypes == [("t", "timestamp_ntz")]
    assert rows.selectExpr("string(t)").first()[0] == "2024-01-01 10:00:00"


def test_appends_match_columns_by_name_and_grow_the_schema(spark, folder):
    table = Table(folder)
    table.append(create_local_dataframe(spark, [(1, "x")], "a int, b string"), "first")
    table.append(create_local_dataframe(spark, [(0.5, 2)], "c double, a int"), "second")
    table.append(create_local_dataframe(spark, [], "d boolean"), "empty")
    assert table.read().columns == ["a", "b", "c", "d"]
    assert_same_rows(table.read(), [(1, "x", None, None), (2, None, 0.5, None)])
    assert_same_rows(table.read_batch("second"), [(2, None, 0.5, None)])


def test_a_changed_type_is_refused(spark, folder):
    table = Table(folder)
    table.append(create_local_dataframe(spark, [(1,)], "a int"), "first")
    with pytest.raises(
        SchemaError, match="A is int in the table but string in the batch"
    ):
        table.append(
            create_local_dataframe(spark, [("1", 2)], "A string, b int"), "second"
        )
    assert_same_rows(table.read(), [(1,)])


def test_a_repeated_batch_adds_nothing(spark, folder):
    table = Table(folder)
    rows = create_local_dataframe(spark, [(1,)], "a int")
    name = "odd name: 50%/*"
    assert [table.append(rows, name), table.append(rows, name)] == [True, False]
    table.replace(table.read())
    assert not table.append(rows, name)
    assert_same_rows(table.read(), [(1,)])


def test_failed_writes_leave_the_table_as_it_was(spark, folder):
    table = Table(folder)
    table.replace(create_local_dataframe(spark, [(1,)], "a int"))
    before = folder.names()
    with pytest.raises(PySparkException, match="lost"):
        table.append(make_failing_df(spark), "second")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(make_failing_df(spark))
    assert folder.names("batch-*") == before
    assert table.append(create_local_dataframe(spark, [(2,)], "a int"), "second")
    assert_same_rows(table.read(), [(1,), (2,)])


def test_a_replacement_keeps_earlier_readers_working(spark, folder):
    table = Table(folder)
    table.replace(create_local_dataframe(spark, [(1,), (2,)], "a int"))
    earlier = table.read()
    table.replace(
        earlier.selectExpr("a + 10 AS a"), folders_by={"parity": col("a") % 2}
    )
    assert_same_rows(earlier, [(1,), (2,)])
    assert_same_rows(table.read(), [(11,), (12,)])
    assert sorted(path.name for path in Path(folder.path).glob("*/parity=*")) == [
        "parity=0",
        "parity=1",
    ]


def test_a_writer_that_is_overtaken_fails_and_loses_no_rows(spark, folder):
    table = Table(folder)
    weeks = table.append_each(
        create_local_dataframe(spark, [(1,), (2,)], "a int"), expr("'week-' || a")
    )
    assert next(weeks) == "week-1"
    table.append(create_local_dataframe(spark, [(3,)], "a int"), "other job")
    with pytest.raises(FileExistsError):
        next(weeks)
    assert_same_rows(table.read(), [(1,), (3,)])


def test_a_replacement_computed_from_an_older_version_is_refused(spark, folder):
    table = Table(folder / "a table")
    row = create_local_dataframe(spark, [(1,)], "a int")
    table.append(row, "first")
    stale = table.read().distinct()
    Table(table.folder).append(row, "other job")
    with pytest.raises(FileExistsError):
        table.replace(stale)
    with pytest.raises(FileExistsError):
        table.replace(row, based_on=1)
    assert_same_rows(table.read(), [(1,), (1,)])


def test_an_append_after_ten_thousand_batches_lists_no_history(
    spark, folder, monkeypatch
):
    def counted(method):
        def call(own, *arguments):
            visited.append((method.__name__, own.path))
            return method(own, *arguments)

        return call

    rows = create_local_dataframe(spark, [("a",)], "k string")
    visited = []
    KeyedTable(folder, ["k"]).replace(rows)
    for number in range(2, 10_001):
        Path(folder.path, f"batch-{number:08d}").mkdir()
    Batch(10_000, "append", "last", 1, base_bytes=10**12, schema=rows.schema).write(
        folder / "batch-00010000"
    )
    for name in ("names", "exists", "read_file"):
        monkeypatch.setattr(Folder, name, counted(getattr(Folder, name)))
    table = KeyedTable(folder, ["k"])
    assert [
        table.append(rows, "next"),
        table.append(rows, "next"),
        table.version(),
    ] == [True, False, 10_001]
    assert ("names", folder.path) not in visited and len(visited) < 60


def test_a_long_history_is_read_from_its_latest_replacement_on(spark, folder):
    for number in range(1, 236):
        batch = Path(folder.path, f"batch-{number:08d}")
        batch.mkdir()
        pq.write_table(pa.table({"a": [number]}), batch / "rows.parquet")
    Batch(235, base=87, schema=StructType.fromDDL("a long")).write(folder / batch.name)
    assert_same_rows(Table(folder).read(), zip(range(87, 236)))


def test_a_stop_just_before_publishing_leaves_the_name_free(spark, folder, monkeypatch):
    table = Table(folder)
    rows = create_local_dataframe(spark, [(1,)], "a int")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_as", lambda *_: 1 / 0)
        table.append(rows, "stopped")
    assert table.append(rows, "other") and table.appended_names("*") == ["other"]
    assert table.append(rows, "stopped") and table.read().count() == 2


def test_reading_an_unwritten_table_fails(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder / "absent").read()


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_keyed_tables_refuse_repeated_and_null_keys(spark, folder, keys):
    table = KeyedTable(folder, ["k"])
    table.replace(create_local_dataframe(spark, [("kept",)], "k string"))
    with pytest.raises(KeyViolation):
        table.replace(
            create_local_dataframe(spark, [(key,) for key in keys], "k string")
        )
    with pytest.raises(KeyViolation):
        table.append(
            create_local_dataframe(spark, [(key,) for key in keys], "k string"),
            "upsert",
        )
    assert_same_rows(table.read(), [("kept",)])


def test_upserts_supersede_rows_and_are_compacted(spark, folder):
    table = KeyedTable(folder, ["k"], min_upserts=3)
    expected = {"a": 9, "b": 9}
    table.replace(create_local_dataframe(spark, expected.items(), "k string, v int"))
    for number, change in enumerate(
        [{"a": 5, "c": 5}, {"a": None}, {"d": 1}, {"c": 0}]
    ):
        table.append(
            create_local_dataframe(spark, change.items(), "k string, v int"),
            f"change-{number}",
        )
        expected |= change
        assert_same_rows(table.read(), expected.items())
    assert [batch.kind for batch in table.batches()].count("replace") == 2


def test_catalog_appends_grow_the_schema(spark):
    append_to_catalog(
        create_local_dataframe(spark, [(1, "x")], "a int, b string"), "growing"
    )
    append_to_catalog(
        create_local_dataframe(spark, [(0.5, 2)], "c double, a int"), "growing"
    )
    with pytest.raises(SchemaError):
        append_to_catalog(create_local_dataframe(spark, [(3,)], "a long"), "growing")
    assert_same_rows(spark.table("growing"), [(1, "x", None), (2, None, 0.5)])


def test_sql_reads_a_catalog_log_whole_after_repeats_stops_and_compaction(
    spark, folder, monkeypatch
):
    with scratch_database(spark) as database:
        log = CatalogLog(folder / "it's a log", f"{database}.log", widening=["a"])
        log.append(
            create_local_dataframe(spark, [(1, "x")], "a int, b string"), "first"
        )
        second = create_local_dataframe(spark, [(0.5, 2**40)], "c double, a long")
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(CatalogLog, "_announce", lambda *_: 1 / 0)
            log.append(second, "second")
        assert_same_rows(spark.sql(f"SELECT a FROM {log.name}"), [(1,)])
        expected = [(1, "x", None), (2**40, None, 0.5)]
        for _ in range(2):
            log.append(second, "second")
            assert_same_rows(spark.sql(f"SELECT a, b, c FROM {log.name}"), expected)
        log.replace(log.read(), folders_by={"parity": col("a") % 2})
        assert_same_rows(spark.sql(f"SELECT a, b, c FROM {log.name}"), expected)
    assert not spark.catalog.databaseExists(database)
    assert_same_rows(log.read(), expected)


def test_sql_sees_each_key_of_a_catalog_table_once(spark, folder):
    with scratch_database(spark) as database:
        table = CatalogKeyedTable(folder, f"{database}.features", ["k"])
        create_local_dataframe(
            spark, [("a", 1), ("b", 1)], "k string, v int"
        ).write.saveAsTable(table.name)
        table.append(
            create_local_dataframe(spark, [("a", 2), ("c", 2)], "k string, v int"),
            "first",
        )
        table.append(
            create_local_dataframe(spark, [(True, "c")], "new boolean, k string"),
            "second",
        )
        with pytest.raises(KeyViolation):
            table.append(
                create_local_dataframe(spark, [(None, 3)], "k string, v int"), "third"
            )
        assert_same_rows(
            spark.table(table.name), [("a", 2, None), ("b", 1, None), ("c", None, True)]
        )


def test_other_peoples_catalog_tables_are_not_taken_over(spark, folder):
    rows = create_local_dataframe(spark, [("a", 1)], "k string, v int")
    with scratch_database(spark) as database:
        name = f"{database}.foreign"
        rows.write.partitionBy("v").saveAsTable(name)
        with pytest.raises(FileExistsError):
            CatalogLog(folder / "log", name).append(rows, "first")
        with pytest.raises(SchemaError, match="can only be read"):
            CatalogKeyedTable(folder / "keyed", name, ["k"]).replace(rows)
        assert_same_rows(CatalogKeyedTable(folder / "keyed", name, ["k"]).read(), rows)
