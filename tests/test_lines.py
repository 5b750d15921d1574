"""Test JSON and syslog line parsing. The malformed and wrongly typed lines in this file are synthetic."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsgauge.session import create_local_dataframe
from opsgauge.sources.feeds import DNS_QUERIES
from opsgauge.sources.lines import parse_feed_lines, parse_json_lines
from tests.builders import make_dns_line
from tests.support import collect_column, collect_single_row, values


def lines(spark, *raw_lines):
    return create_local_dataframe(
        spark,
        [{"line": line, "original": line} for line in raw_lines],
        "line string, original string",
    )


def parse(
    spark, *raw_lines, schema="text string, whole bigint, real double", file_keys=None
):
    return parse_json_lines(
        lines(spark, *raw_lines), StructType.fromDDL(schema), file_keys
    )


def filter_well_formed(parsed_df):
    return parsed_df.filter("_malformed_line IS NULL")


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"text": "caf\\u00e9", "whole": "n/a", "real": 2}': ("café", None, 2.0),
        '{"text": "a", "whole": 1.5, "real": "2"}': ("a", None, None),
        '{"text": "a", "whole": 99999999999999999999, "real": [1]}': ("a", None, None),
        '{"text": {"inner": 1}, "whole": 1}': (None, 1, None),
        '{"text": ["a"], "whole": 1}': (None, 1, None),
        '{"text": "\\"real\\":", "real": 5, "r\\u0065al" : "n/a", "whole": "x", "whole": 2}': (
            '"real":',
            2,
            None,
        ),
        '{"text": 1.50, "whole": 1, "whole": [2]}': ("1.50", None, None),
        '{"TEXT": "a", "unknown": {"text": "b"}, "whole": 1}': (None, 1, None),
    }
    assert {
        row.original: row[:3] for row in parse(spark, *expected).collect()
    } == expected


def test_string_fields_preserve_number_and_boolean_literals(spark):
    expected = {
        '{"text": 1.50}': "1.50",
        '{"text": 1e3}': "1e3",
        '{"text": 7}': "7",
        '{"text": -0}': "-0",
        '{"text": "0"}': "0",
        '{"text": 1e999}': "1e999",
        '{"text": -1E999}': "-1E999",
        '{"text": true}': "true",
        '{"text": "[urgent] {\\"text\\": 1.0}"}': '[urgent] {"text": 1.0}',
        '{"text": "first", "text": "last"}': "last",
    }
    assert dict(values(parse(spark, *expected), "original", "text")) == expected


def test_quoted_numeric_strings_skip_repair(spark, monkeypatch):
    monkeypatch.setattr(
        "opsgauge.sources.lines._repair_text_values",
        lambda _: F.raise_error("line").cast("string"),
    )
    texts = ["0", "17.4", "[urgent] disk"]
    assert (
        values(
            parse(spark, *(json.dumps({"text": text, "real": 1.5}) for text in texts)),
            "text",
        )
        == texts
    )


def test_accepts_only_valid_json_objects_and_drops_blank_lines(spark):
    malformed_lines = [
        '{"text": "a", "whole":',
        '{"text": "a"} trailing',
        '{"text": "a"}{"text": "b"}',
        '{"text": "a"},{"text": "b"}',
        '{"text": "a"}}',
        '{"text": "b"}],"y":[1',
        '{"text": "b"},{}],"y":[1',
        '[{"text": "a"}]',
        "{'text': 'a'}",
        '{"text": "a", "real": NaN}',
        '{"text": "a",}',
        "null",
        "17",
        "collector restarted",
    ]
    parsed_df = parse(spark, *malformed_lines, "", " \t\r", ' {"text": "a"}\r', "{}")
    malformed_rows = values(
        parsed_df.dropna(subset="_malformed_line"),
        "_malformed_line",
        "text",
        "whole",
        "real",
    )
    assert malformed_rows == [
        (line, None, None, None) for line in sorted(malformed_lines)
    ]
    assert values(filter_well_formed(parsed_df), "text") == [None, "a"]


def test_parsing_fuzzed_lines_matches_strict_json_parser(spark):
    valid_line = '{"text": "a\\"b", "extra": [1, {"x": null}], "whole": -12, "nested": {"flag": true}, "real": 1.5e2}'
    rng, fuzzed_lines = random.Random(4), set()
    while len(fuzzed_lines) < 4000:
        start = rng.randrange(len(valid_line))
        noise = "".join(rng.choices('{}[],:"\\ 0-.etn\t', k=rng.randrange(3)))
        fuzzed_lines.add(
            valid_line[:start]
            + noise
            + valid_line[start + rng.choice([0, 1, 2, 5, 14, 200]) :]
        )

    def parse_with_stdlib(line):
        try:
            record = json.loads(line)
        except ValueError:
            return None
        if isinstance(record, dict):
            return (record.get("whole") if type(record.get("whole")) is int else None,)
        return None

    parsed_df = parse(
        spark,
        *fuzzed_lines,
        schema="text string, whole bigint, nested struct<flag boolean>, real double",
    )
    accepted = {
        row.original: (row.whole,) for row in filter_well_formed(parsed_df).collect()
    }
    assert accepted == {
        line: parse_with_stdlib(line)
        for line in fuzzed_lines
        if parse_with_stdlib(line)
    }


def test_dotted_keys_do_not_collide_with_nested_fields(spark):
    line = '{"host.ip": "flat", "host": {"ip": "nested"}}'
    row = collect_single_row(
        parse(spark, line, schema="`host.ip` string, host struct<ip string>")
    )
    assert (row["host.ip"], row["host"].ip) == ("flat", "nested")


def test_source_keys_are_mapped_to_schema_fields(spark):
    line = '{"@timestamp": "now", "metrics": {"Utilization": 40}}'
    key_mapping = {"event_time": "@timestamp", "metrics.utilization": "Utilization"}
    row = collect_single_row(
        parse(
            spark,
            line,
            schema="event_time string, metrics struct<utilization bigint>",
            file_keys=key_mapping,
        )
    )
    assert (row["event_time"], row["metrics"].utilization) == ("now", 40)


def test_syslog_parser_uses_first_match_and_drops_unmatched_lines(spark):
    raw_lines = (
        "<30>" + make_dns_line("Jan  9 12:00:00") + " [cached]",
        make_dns_line(ms="?"),
        make_dns_line(domain="first.example")
        + " "
        + make_dns_line(domain="second.example"),
        make_dns_line()[:60],
        "x" * 200_000,
        "",
    )
    parsed_df = parse_feed_lines(lines(spark, *raw_lines), DNS_QUERIES)
    assert collect_column(parsed_df, "raw_log") == list(raw_lines[:3])
    assert collect_column(parsed_df, "syslog_timestamp")[0] == "Jan  9 12:00:00"
    assert collect_column(parsed_df, "response_ms") == [3.25, None, 3.25]
    assert collect_column(parsed_df, "query_domain")[2] == "first.example"
