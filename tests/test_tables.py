from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opsgauge.operators.merge import (
    FILTER_WORDS,
    latest_by_day,
    latest_per_key,
    merge_latest,
    upsert,
)
from opsgauge.session import create_local_dataframe
from opsgauge.sources import increments
from opsgauge.sources.tables import SchemaChanged, Table, TableNotFound
from tests.builders import january
from tests.support import values


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


def make_reports_df(spark, *rows):
    records = [
        {"key": key, "seen": seen, "day": january(day)} for key, seen, day in rows
    ]
    return create_local_dataframe(spark, records, "key string, seen int, day date")


def merge(table, df, *days, **options):
    merge_latest(
        table, df, "key", "seen", "day", [january(day) for day in days], **options
    )


def test_table_is_created_on_first_write_even_if_empty(spark, table):
    with pytest.raises(TableNotFound):
        table.read()
    table.overwrite(make_reports_df(spark), "day")
    assert (table.read().columns, table.read().count()) == (["key", "seen", "day"], 0)


def test_failed_overwrite_preserves_previous_version(spark, table):
    table.overwrite(spark.range(3), progress=1)
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df, progress=2)
    assert values(table.read(), "id") == [0, 1, 2]
    assert table.has_reached(1) and not table.has_reached(2)


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])
    (superseded_folder,) = table.superseded_folders()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())


def test_overwrite_rejects_schema_change_when_replace_schema_is_false(spark, table):
    table.overwrite(spark.range(1))
    with pytest.raises(SchemaChanged):
        table.overwrite(spark.range(1).toDF("other"), replace_schema=False)
    table.overwrite(spark.range(1).toDF("other"))
    assert table.read().columns == ["other"]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.sql("SELECT 1 AS `a.b`, named_struct('x', 1) AS s"))
    table.append(
        spark.sql("SELECT 2 AS `a.b`, named_struct('x', 2, 'y', 3) AS s, 'new' AS c")
    )
    assert values(table.read(), "`a.b`", "s.y", "c") == [(1, None, None), (2, 3, "new")]
    with pytest.raises(SchemaChanged):
        table.append(spark.sql("SELECT 'text' AS `a.b`"))


def test_replace_days_overwrites_or_clears_only_listed_partitions(spark, table):
    table.append(make_reports_df(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, 3)), "day")
    table.replace_days(
        make_reports_df(spark, ("d", 1, 2)), "day", [january(2), january(3)]
    )
    assert values(table.read(), "key") == ["a", "d"]
    assert table.version().days_after(1) == [january(2), january(3)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "day=2024-01-02",
        "day=2024-01-03",
    ]


def test_new_and_existing_readers_resolve_latest_version(spark, table):
    existing_reader = Table(spark, table.path)
    for version in range(1, 10):
        table.overwrite(spark.range(version, numPartitions=1))
        assert Table(spark, table.path).version().number == version
        if version % 3 == 0:
            assert existing_reader.read().count() == version


@pytest.mark.parametrize("prefix", ["ops_", "ops."])
def test_register_exposes_tables_to_sql_with_prefix(spark, warehouse, prefix):
    warehouse.publish("numbers", spark.range(4))
    warehouse.table("gold", "nothing").overwrite(make_reports_df(spark), "day")
    for day in (1, 2):
        warehouse.table("gold", "daily").append(
            make_reports_df(spark, ("a", 1, day)), "day"
        )
    assert warehouse.register("gold", prefix) == [
        prefix + name for name in ("daily", "nothing", "numbers")
    ]
    assert spark.sql(f"SELECT sum(id) FROM {prefix}numbers").first()[0] == 6
    assert values(spark.table(f"{prefix}daily")) == [
        ("a", 1, january(1)),
        ("a", 1, january(2)),
    ]
    assert values(spark.table(f"{prefix}nothing"), "key") == []


def test_latest_per_key_deduplicates_null_keys_only_when_enabled(spark):
    df = make_reports_df(spark, ("a", 1, 1), ("a", 2, 1), (None, 3, 1), (None, 4, 1))
    assert values(latest_per_key(df, "key", "seen"), "seen") == [2, 3, 4]
    assert values(latest_per_key(df, "key", "seen", null_is_key=True), "seen") == [2, 4]


@pytest.mark.parametrize("null_is_key", [False, True])
@pytest.mark.parametrize("words", [1, 16, FILTER_WORDS])
def test_latest_by_day_is_independent_of_duplicate_key_filter_size(
    spark, monkeypatch, words, null_is_key
):
    monkeypatch.setattr("opsgauge.operators.merge.FILTER_WORDS", words)
    keys = [*(f"k{n % 700}" for n in range(1000)), *["hot"] * 300, None, None]
    history = [(key, seen, 1 + seen % 3) for seen, key in enumerate(keys)]
    expected_by_key = {
        key if key or null_is_key else seen: (key, seen, day)
        for key, seen, day in history
    }
    df = make_reports_df(spark, *history, *history[400:410]).repartition(4)
    assert values(latest_by_day(df, "key", "seen", "day", null_is_key)) == values(
        make_reports_df(spark, *expected_by_key.values())
    )


def test_upsert_replaces_entire_matched_rows(spark):
    target_df = make_reports_df(spark, ("a", 9, 1), ("b", 1, 1), (None, 1, 1))
    source_df = make_reports_df(spark, ("a", 2, 2), (None, 2, 2))
    assert values(upsert(target_df, source_df, "key"), "key", "seen") == [
        (None, 1),
        (None, 2),
        ("a", 2),
        ("b", 1),
    ]
    assert upsert(None, source_df, "key") is source_df


def test_merge_keeps_latest_records_and_rewrites_only_changed_partitions(spark, table):
    merge(
        table,
        make_reports_df(
            spark, ("quiet", 1, 1), ("renewed", 1, 2), ("fresh", 9, 1), (None, 1, 2)
        ),
        1,
        2,
    )
    unchanged_files = table.read([january(1)]).inputFiles()
    late_df = make_reports_df(spark, ("renewed", 5, 3), ("fresh", 2, 3), (None, 2, 3))
    for _ in range(2):
        merge(table, late_df, 3)
        assert values(table.read(), "key", "seen") == [
            (None, 1),
            (None, 2),
            ("fresh", 9),
            ("quiet", 1),
            ("renewed", 5),
        ]
    assert table.read([january(1)]).inputFiles() == unchanged_files
    assert all(Path(file.removeprefix("file://")).exists() for file in unchanged_files)


def test_reprocessing_partition_applies_corrections_and_restores_earlier_records(
    spark, table
):
    earlier_rows = [("withdrawn", 1, 1), ("backdated", 5, 1), (None, 1, 1)]
    initial_df = make_reports_df(
        spark,
        *earlier_rows,
        ("withdrawn", 9, 2),
        ("backdated", 9, 2),
        ("corrected", 9, 2),
        (None, 9, 2),
    )
    merge(table, initial_df, 1, 2, null_is_key=True)
    merge(
        table,
        make_reports_df(spark, *earlier_rows, ("backdated", 2, 2), ("corrected", 3, 2)),
        2,
        null_is_key=True,
    )
    assert values(table.read(), "key", "seen") == [
        (None, 1),
        ("backdated", 5),
        ("corrected", 3),
        ("withdrawn", 1),
    ]


def test_upsert_writes_only_changed_rows_until_compaction(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(increments, "MAX_FOLDERS", 3)
    keyed_table = increments.KeyedTable(table, "key")
    stored_row_counts = []
    for changes in ({"a": 1, "b": 1}, {"a": 3}, {"a": 2, "c": 1}, {"b": 2}, {"c": 2}):
        keyed_table.upsert(
            make_reports_df(spark, *((key, seen, 1) for key, seen in changes.items()))
        )
        stored_row_counts.append(table.read().count())
    assert stored_row_counts == [2, 3, 5, 3, 4]
    warehouse.register("silver", "keyed.")
    for current_df in (warehouse.read("silver", "things"), spark.table("keyed.things")):
        assert values(current_df) == [(key, 2, january(1)) for key in "abc"]


def test_append_by_day_keeps_folder_count_bounded(spark, table, monkeypatch):
    monkeypatch.setattr(increments, "MAX_FOLDERS", 3)
    monkeypatch.setattr(increments, "QUIET_WRITES", 2)
    folder_counts = []
    for batch_id, day in enumerate([1, 1, 2, 2, 2]):
        increments.append_by_day(
            table, make_reports_df(spark, ("a", batch_id, day)), "day", batch_id
        )
        folder_counts.append(len(table.version().folders))
    assert folder_counts == [1, 2, 3, 3, 2]
    assert values(table.read(), "seen") == [0, 1, 2, 3, 4] and table.has_reached(4)
