"""Tests for daily file ingestion, using synthetic edge-case text and malformed lines."""

import json
from decimal import Decimal

import pytest

from opsgauge.plans.backfill import split_days
from opsgauge.silver.queries import load_infra_alerts
from opsgauge.sources import drift
from opsgauge.sources.archive import Archive
from opsgauge.sources.feeds import APP_SESSIONS, SEGMENT_FLOWS, TICKETS
from opsgauge.sources.files import Deliveries
from tests.builders import SETTINGS, iso_timestamp_at, january, write_archive
from tests.support import collect_single_row, values

SINGLE_LINE_TEXTS = [
    " padded ",
    "\ttab ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "#hash",
    "帳票 é",
    "null",
]
MULTI_LINE_TEXTS = [
    "two\nlines",
    "\n\n",
    "carriage\r\nreturn",
    "lone\rreturn",
    '"\n",x',
    "long " * 10_000,
]


def write_feed_file(root, feed_name, file_name, text):
    (root / feed_name).mkdir(exist_ok=True)
    (root / feed_name / file_name).write_bytes(text.encode())


def test_files_are_selected_by_date_in_file_name(spark, tmp_path):
    for file_name in (
        "sessions_20240101.jsonl",
        "sessions 20240102 part 1.jsonl",
        "sessions_20240103.jsonl",
        "notes.txt",
    ):
        write_feed_file(
            tmp_path, "app_sessions", file_name, json.dumps({"session_id": file_name})
        )
    deliveries = Deliveries.find(
        spark, str(tmp_path), "app_sessions", [january(2), january(9)]
    )
    row = collect_single_row(deliveries.records(APP_SESSIONS, SETTINGS.as_of))
    assert (row["batch_date"], row["session_id"]) == (
        january(2),
        "sessions 20240102 part 1.jsonl",
    )
    assert row["_source_file"].endswith("1.jsonl") and row[
        "_ingested_at"
    ] == SETTINGS.as_of.replace(tzinfo=None)


def test_resent_file_supersedes_only_its_batch_date(spark, tmp_path):
    file_names = [
        "a_20240101.csv",
        "a_20240101_resent.csv",
        "a_20240102.csv",
        "present_20240102.csv",
    ]
    for name in file_names:
        write_feed_file(tmp_path, "tickets", name, "")
    assert Deliveries.find(spark, str(tmp_path), "tickets").paths == [
        f"{tmp_path}/tickets/{name}" for name in file_names[1:]
    ]


def test_csv_columns_map_by_position_and_invalid_values_are_null(spark, tmp_path):
    text = "any,header\r\nt, S1 ,WAN,,a,b,TCP,many,5,0.5,x,1,2,True,N,tap\r\n"
    write_feed_file(tmp_path, "segment_flows", "f_20240101.csv", text)
    flows_df = Deliveries.find(spark, str(tmp_path), "segment_flows").records(
        SEGMENT_FLOWS, SETTINGS.as_of
    )
    columns = (
        "segment_id",
        "location",
        "bytes_in",
        "bytes_out",
        "latency_ms",
        "anomaly_flag",
        "data_source",
    )
    assert values(flows_df, *columns) == [(" S1 ", None, None, 5, None, True, "tap")]


@pytest.mark.parametrize(
    ("feed", "field", "texts"),
    [
        (TICKETS, "case_number", SINGLE_LINE_TEXTS + MULTI_LINE_TEXTS),
        (TICKETS, "description", SINGLE_LINE_TEXTS + MULTI_LINE_TEXTS),
        (SEGMENT_FLOWS, "event_time", SINGLE_LINE_TEXTS),
        (
            APP_SESSIONS,
            "app_name",
            SINGLE_LINE_TEXTS + MULTI_LINE_TEXTS + ["", "17.40", "[x]"],
        ),
    ],
    ids=["first-cell", "multi-line-cell", "csv", "json"],
)
def test_edge_case_text_round_trips_through_files(spark, tmp_path, feed, field, texts):
    archive_dir = write_archive(
        tmp_path, **{feed.name: [{field: text} for text in texts] + [{}]}
    )
    Archive(spark, archive_dir).replay(feed, str(tmp_path / "raw"))
    ingested_df = Deliveries.find(spark, str(tmp_path / "raw"), feed.name).records(
        feed, SETTINGS.as_of
    )
    assert values(ingested_df, field) == [None, *sorted(texts)]


def test_alert_deduplication_keeps_last_line_on_ties_across_files_and_splits(
    spark, tmp_path, many_slices, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    record_numbers = [i * 37 % 600 for i in range(600)]
    alerts = [
        {"alert_id": f"a{n % 40}", "timestamp": iso_timestamp_at(0), "metric_value": n}
        for n in record_numbers
    ]
    lines = [
        {
            "feed": "infra_alerts",
            "record_no": alert["metric_value"],
            "line": json.dumps(alert),
        }
        for alert in alerts
    ]
    merged_df = load_infra_alerts(spark, write_archive(tmp_path, feed_lines=lines))
    assert values(merged_df, "metric_value") == [*range(560, 600)]


def test_reads_new_feed_with_inferred_schema(spark, tmp_path):
    write_feed_file(
        tmp_path, "new", "new_20240101.jsonl", '{"host": {"name": "a"}}\n{"port": 80}\n'
    )
    records_df = Deliveries.find(spark, str(tmp_path), "new").inferred_records(
        SETTINGS.as_of
    )
    assert values(records_df, "host.name", "port", "batch_date") == [
        (None, 80, january(1)),
        ("a", None, january(1)),
    ]


def test_split_days_assigns_every_day_to_a_batch():
    assert split_days([1, 2, 3, 4], 3) == [[1], [2], [3, 4]]
    assert (split_days([1], 3), split_days([], 3)) == ([[1]], [[]])


@pytest.mark.parametrize("days", [(1, 2, 3), (3, 2, 1)])
def test_schema_evolution_widens_types_losslessly_in_any_load_order(
    spark, tmp_path, warehouse, days
):
    narrow_jsonl = (
        '{"a.b": 1, "n": 7, "mixed": 5, "never": null, "flag": true}\n{"cut": \n'
    )
    write_feed_file(tmp_path, "f", "f_20240101.jsonl", narrow_jsonl)
    write_feed_file(tmp_path, "f", "f_20240102.jsonl", "\n{}\n")
    wide_jsonl = '{"a.b": 1.0, "n": 99999999999999999999, "N": {"x": 1}, "mixed": "5", "tags": [], "batch_date": "x"}'
    write_feed_file(tmp_path, "f", "f_20240103.jsonl", wide_jsonl)
    table = warehouse.table("bronze", "f")
    for day in (*days, days[0]):
        drift.land_with_schema_evolution(
            Deliveries.find(spark, str(tmp_path), "f", [january(day)]),
            table,
            SETTINGS.as_of,
        )

    assert values(drift.field_profile(table.read())) == [
        ("N", "object", january(3), 1, 2),
        ("a.b", "decimal", january(1), 2, 1),
        ("batch_date", "text", january(3), 1, 2),
        ("flag", "boolean", january(1), 1, 2),
        ("mixed", "text", january(1), 2, 1),
        ("n", "integer", january(1), 2, 1),
        ("tags", "array", january(3), 1, 2),
    ]
    widened_df = drift.read_widened(table)
    (large_int_column,) = (
        name for name, dtype in widened_df.dtypes if dtype == "decimal(38,0)"
    )
    assert values(widened_df, "`a.b`", "mixed", large_int_column) == [
        (None, None, None),
        (1.0, "5", Decimal(7)),
        (1.0, "5", Decimal(10**20 - 1)),
    ]


def land(spark, root, table, *days):
    drift.land_with_schema_evolution(
        Deliveries.find(spark, str(root), "f", [january(day) for day in days]),
        table,
        SETTINGS.as_of,
    )


def test_wide_schema_has_same_field_profile_for_incremental_and_single_loads(
    spark, tmp_path, warehouse
):
    for day in (1, 2):
        write_feed_file(
            tmp_path,
            "f",
            f"f_2024010{day}.jsonl",
            json.dumps({f"k{day}_{n}": n for n in range(1001)}),
        )
        land(spark, tmp_path, warehouse.table("bronze", "apart"), day)
    land(spark, tmp_path, warehouse.table("bronze", "together"), 1, 2)
    incremental_profile, single_load_profile = (
        values(drift.field_profile(warehouse.read("bronze", name)))
        for name in ("apart", "together")
    )
    assert (
        incremental_profile == single_load_profile and len(single_load_profile) == 2002
    )


def test_types_are_inferred_from_json_literals_without_data_loss(
    spark, tmp_path, warehouse
):
    line = f'{{"dup": {{"a": 1, "a": 2}}, "long": {"9" * 40}, "round": {10**19}.0, "fake": "[1]", "k:2": -0}}'
    write_feed_file(tmp_path, "f", "f_20240101.jsonl", line)
    land(spark, tmp_path, table := warehouse.table("bronze", "f"), 1)
    field_types = dict(values(drift.field_profile(table.read()), "field", "kind"))
    assert field_types == {
        "dup": "object",
        "long": "integer",
        "round": "decimal",
        "fake": "text",
        "k:2": "integer",
    }
    widened_df = drift.read_widened(table).selectExpr(
        "string(dup)", "long", "round", drift.RAW_LINE
    )
    assert values(widened_df) == [('{"a":1,"a":2}', "9" * 40, 1e19, line)]


def test_quoted_newlines_are_preserved_and_unclosed_quote_affects_only_one_line(
    spark, tmp_path, caplog
):
    write_feed_file(
        tmp_path, "segment_flows", "a 20240101.csv", 'header\nt,"S\n1",WAN\nt,S2\n'
    )
    write_feed_file(
        tmp_path, "segment_flows", "b_20240101.csv", 'header\nt,S3,"WAN\nt,S4\n'
    )
    write_feed_file(tmp_path, "segment_flows", "c_20240101.csv", 'header\nt,"S5"\n')
    flows_df = Deliveries.find(spark, str(tmp_path), "segment_flows").records(
        SEGMENT_FLOWS, SETTINGS.as_of
    )
    assert values(flows_df, "segment_id") == ["S\n1", "S2", "S3", "S4", "S5"]
    assert "b_20240101.csv" in caplog.text and "c_20240101.csv" not in caplog.text
