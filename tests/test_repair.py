"""Tests for repairing quarantined records, using synthetic malformed log lines."""

from haulstats.plans import ingest
from haulstats.plans.ingest_sql import INGEST_ROUTE_STOPS, RECORD_VALIDITY
from tests.awkward_tables import BOM
from tests.support import (
    assert_same_table,
    frame,
    make_log_rows,
    record,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

VALID_RECORD = record(weight=12.5)
WEIGHT_LAST_RECORD = record(weight=None)[:-1] + "{svoris=12.5}}"
RECOVERABLE_RECORDS = [
    " " + VALID_RECORD,
    BOM + VALID_RECORD,
    "\xa0   " + WEIGHT_LAST_RECORD + " \t ",
    WEIGHT_LAST_RECORD + " ",
    record(weight="12,5"),
    record(weight="12.5 kg"),
    record(weight="12,50KG"),
    record(weight="=12.5"),
    VALID_RECORD.replace("svoris", "Svoris"),
    VALID_RECORD.replace("{svoris", "{oops}{svoris"),
    VALID_RECORD.replace("{svoris", "{note=gate=3}{svoris"),
    WEIGHT_LAST_RECORD.replace("12.5", "12,5")[:-1] + "{zo",
    WEIGHT_LAST_RECORD.replace("12.5", "12,5")[:-1],
    VALID_RECORD[2:],
]
UNRECOVERABLE_RECORDS = [
    "",
    record(weight="x"),
    record(weight=""),
    record(weight="1,250"),
    record(weight="3 lb"),
    record(weight="1=2"),
    record(route=None),
    VALID_RECORD.replace("svoris", "taros svoris"),
    WEIGHT_LAST_RECORD.removesuffix(".5}}"),
]


def test_repairs_only_unambiguous_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stop_log=make_log_rows(
            [VALID_RECORD, *RECOVERABLE_RECORDS, *UNRECOVERABLE_RECORDS]
        ),
    )
    expected = [
        (i + 1, 1, "101", "2024-03-01", "van", 12.5, 1, i > 0)
        for i in range(1 + len(RECOVERABLE_RECORDS))
    ]
    assert to_sorted_tuples(ingest.quarantine_repair(spark, data_dir)) == expected


def test_repair_is_idempotent(spark, output):
    log_df = frame(
        spark,
        "stop_log",
        make_log_rows(
            [
                " "
                + VALID_RECORD
                + VALID_RECORD
                + record(weight="12,5")
                + WEIGHT_LAST_RECORD
                + "\t"
            ]
        ),
    )
    table = ingest.load_route_stops(log_df, output)
    assert table.accepted().count() == 1
    for _ in range(2):
        ingest.add_repaired_stops(table, log_df)
        assert to_sorted_tuples(table.accepted().select("record_no", "weight")) == [
            (n, 12.5) for n in (1, 2, 3, 4)
        ]


def test_repair_preserves_loaded_stops_and_adds_only_quarantined_records(
    spark, data_dir
):
    stops_df = ingest.quarantine_repair(spark, data_dir)
    assert_same_table(
        stops_df.where("NOT repaired").drop("repaired"),
        run_sql(data_dir, INGEST_ROUTE_STOPS),
    )
    quarantined_keys = {
        row[:2] for row in to_sorted_tuples(run_sql(data_dir, RECORD_VALIDITY))
    }
    repaired_keys = to_sorted_tuples(
        stops_df.where("repaired").select("line_id", "record_no")
    )
    assert len(set(repaired_keys)) == len(repaired_keys) >= len(quarantined_keys) / 4
    assert set(repaired_keys) <= quarantined_keys
