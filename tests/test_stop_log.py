"""Tests for the stop log's route and weight parsers. The malformed lines are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from haulstats.operators.stop_log import (
    route_reading,
    route_stops,
    weight_reading,
    weight_stops,
)
from haulstats.plans import ingest, ingest_sql, log_audits, log_audits_sql
from tests.support import (
    assert_same_table,
    frame,
    make_log_rows,
    record,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

RECORD_PREFIX = "{{marsrutas=1}{sustojimo data=d}{Masinos tipas=van}{svorio grupe=<50}"

# Maps each line to its (route parser, weight parser) results: the weight if valid, otherwise the error status.
EXPECTED_PARSE_RESULTS = {
    RECORD_PREFIX + "{svoris=2.5}}": (2.5, 2.5),
    RECORD_PREFIX + "{other={x}}{svoris=2}}": (2.0, 2.0),
    RECORD_PREFIX + "{svoris=1}{svoris=2}}": (2.0, 2.0),
    RECORD_PREFIX + "{svoris=1}{svoris=x}}": ("bad_number", 1.0),
    RECORD_PREFIX + "}": ("missing_key", 0.0),
    RECORD_PREFIX + "{Svoris=2}{taros svoris=3}}": ("missing_key", 0.0),
    RECORD_PREFIX + "{svoris=}}": ("bad_number", 0.0),
    RECORD_PREFIX + "{svoris=1,5}}": ("bad_number", 0.0),
    RECORD_PREFIX + "{junk}{svoris=2}}": ("missing_key", "bad_field"),
    RECORD_PREFIX + "{svoris=2}{junk}{a=b=c}}": (2.0, "bad_field"),
    RECORD_PREFIX + "{svoris=2}{other=a=b}}": ("bad_field", "bad_field"),
    "{{svoris=x}}": ("missing_key", "missing_key"),
    RECORD_PREFIX + "{svoris=2}{svorio grupe=}}": (2.0, "missing_key"),
    RECORD_PREFIX + "{svoris=2}{marsrutas=}}": (2.0, 2.0),
    " " + RECORD_PREFIX + "{svoris=2}}": ("missing_key", 2.0),
    RECORD_PREFIX + "{svoris=2}} ": ("bad_number", 2.0),
    "\N{DELIVERY TRUCK}\xe9"
    + RECORD_PREFIX[2:]
    + "{svoris=2\xe9\N{DELIVERY TRUCK}": (2.0, 0.0),
    "": ("missing_key", "bad_field"),
}


@pytest.mark.parametrize(("reading", "side"), [(route_reading, 0), (weight_reading, 1)])
def test_malformed_lines_yield_expected_weight_or_status(spark, reading, side):
    parsed_df = reading(
        frame(spark, "stop_log", make_log_rows(EXPECTED_PARSE_RESULTS))
    ).select("line_id", "status", "weight")
    results = [
        weight if status == "ok" else status
        for _, status, weight in to_sorted_tuples(parsed_df)
    ]
    assert results == [expected[side] for expected in EXPECTED_PARSE_RESULTS.values()]


@pytest.mark.parametrize(
    ("stops", "ending", "status"),
    [
        (route_stops, "{svoris=1,5}}", "bad_number"),
        (route_stops, "{svoris==2}}", "bad_field"),
        (weight_stops, "{junk}}", "bad_field"),
    ],
)
def test_strict_mode_raises_with_record_in_error_message(spark, stops, ending, status):
    log_df = frame(spark, "stop_log", make_log_rows([record(), RECORD_PREFIX + ending]))
    with pytest.raises(
        SparkRuntimeException, match=f"{status} in the stop log: marsrutas=1"
    ):
        stops(log_df, strict=True).count()


def test_strict_mode_skips_incomplete_records_without_raising(spark):
    log_df = frame(
        spark,
        "stop_log",
        make_log_rows([record(), record(route=None, group=None, weight="x")]),
    )
    assert (
        route_stops(log_df, strict=True).count()
        == weight_stops(log_df, strict=True).count()
        == 1
    )


def test_long_lines_and_records_are_not_truncated(spark):
    lines = [
        record() * 5000,
        RECORD_PREFIX
        + "{a=}b}c}" * 50_000
        + "{note="
        + "}x" * 100_000
        + "}{svoris=7}}",
    ]
    log_df = frame(spark, "stop_log", make_log_rows(lines))
    for stops_df in (route_stops(log_df), weight_stops(log_df)):
        assert to_sorted_tuples(stops_df.groupBy("line_id").sum("weight")) == [
            (1, 50_000.0),
            (2, 7.0),
        ]


TEXT_STRATEGY = st.text(
    st.characters(codec="utf-8", exclude_characters="{}="), max_size=8
)
STOP_STRATEGY = st.tuples(
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.floats(-1e37, 1e37),
    TEXT_STRATEGY.filter(bool),
    st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(STOP_STRATEGY, min_size=10, max_size=40))
def test_serialized_stops_round_trip(spark, stops):
    log_df = frame(
        spark, "stop_log", make_log_rows(["".join(record(*stop) for stop in stops)])
    )
    columns = [
        "route",
        "stop_date",
        "vehicle_type",
        "weight",
        "weight_group",
        "parcels",
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(
            route_stops(log_df, columns).select("record_no", *columns)
        )
    ] == stops


@pytest.fixture(scope="module")
def noise_dir(tmp_path_factory):
    """Write a fuzzed stop log of random token sequences and valid lines with one random mutation each."""
    rng = random.Random(3)
    tokens = [
        "{",
        "}",
        "{{",
        "}}",
        "}{",
        "}}{{",
        "=",
        " ",
        "\n",
        "1",
        ".",
        "e",
        "\xe9",
        "$1",
        "\\",
        RECORD_PREFIX,
    ]
    tokens += [
        "svoris=",
        "}{svoris=",
        "}{svoris=2",
        "}{svorio grupe=",
        "}{marsrutas=",
        "}{a=b",
    ] * 2
    lines = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)]
    valid_line = record() + record(weight=2.5)
    for _ in range(20_000):
        offset = rng.randrange(len(valid_line) + 1)
        lines.append(
            valid_line[:offset]
            + rng.choice(["", *tokens])
            + valid_line[offset + rng.randrange(4) :]
        )
    return write_tables(tmp_path_factory.mktemp("noise"), stop_log=make_log_rows(lines))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (log_audits.extract_fields, log_audits_sql.EXTRACT_FIELDS),
        (log_audits.log_key_profile, log_audits_sql.LOG_KEY_PROFILE),
        (log_audits.reading_differences, log_audits_sql.READING_DIFFERENCES),
        (ingest.record_validity, ingest_sql.RECORD_VALIDITY),
        (ingest.ingest_weight_stops, ingest_sql.INGEST_WEIGHT_STOPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql_on_fuzzed_input(spark, noise_dir, job, sql):
    assert_same_table(job(spark, noise_dir), run_sql(noise_dir, sql))


def test_preview_skips_many_consecutive_rejected_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stop_log=make_log_rows([record(weight=1), *[""] * 500, record(weight=2) * 3]),
    )
    preview_df = log_audits.preview_stops(spark, data_dir, count=3)
    assert to_sorted_tuples(preview_df) == [
        (1, 1, "<50", 1.0),
        (502, 1, "<50", 2.0),
        (502, 2, "<50", 2.0),
    ]
