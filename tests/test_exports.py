"""Tests for parsing and ingesting CSV exports. The malformed records are synthetic test data."""

import csv
import random

import pytest

from tests.builders import (
    HEADER,
    at,
    collect_column,
    stages_run,
    collect_tuples,
    write_export,
)
from tests.comparison import assert_tables_equal
from tests.faults import stopped_at
from tillstone.functions.csv_fields import MISSING_TOKENS
from tillstone.operators.cleaning import clean_transactions
from tillstone.plans import recovery
from tillstone.plans.ingest import (
    MALFORMED_RECORDS,
    IngestReport,
    MalformedRecordError,
    ingest_exports,
    read_purchases,
)
from tillstone.plans.recovery import replay_quarantine
from tillstone.queries.ingest import TILL_FORMATS
from tillstone.schema import INPUT_TABLES, LINE_COLUMNS
from tillstone.sources.exports import ExportFormat, read_exports, restore_exports
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import create_literal_table


def make_csv_record(
    invoice="1",
    description="TRAY",
    quantity="2",
    time="2024-03-05 14:07:00",
    price="1.5",
    customer="7.0",
):
    return f"{invoice},A,{description},{quantity},{time},{price},{customer},Aldermark"


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_export(tmp_path / "a b+c.csv", HEADER, make_csv_record(), ending="\r\n")
    write_export(
        tmp_path / "branch" / "other.csv",
        '"InvoiceDate",Invoice,Customer ID,Country,StockCode,Quantity,Price,Description,Till',
        '2024-03-05 14:07:00,"1",7,"Aldermark","A",2,1.5,"TRAY",T5',
    )
    expected = ("1", "A", "TRAY", 2, at("2024-03-05 14:07"), 1.5, 7.0, "Aldermark")
    records = read_exports(spark, str(tmp_path))
    assert collect_tuples(records, "file_name", *LINE_COLUMNS) == [
        ("a b+c.csv", *expected),
        ("branch/other.csv", *expected),
    ]


def test_parses_quoted_fields_and_latin_1(spark, tmp_path):
    expected_by_field = {
        '"£ 7"" FRAME, RED"': '£ 7" FRAME, RED',
        '9" ÉCRU': '9" ÉCRU',
        'a""b': 'a""b',
        '"a"b': '"a"b',
        ' "padded" ': ' "padded" ',
        '""""': '"',
        "back\\slash\x00\x85": "back\\slash\x00\x85",
        '"' + 'x"",' * 20_000 + '"': 'x",' * 20_000,
    }
    path = write_export(
        tmp_path / "a.csv",
        HEADER,
        *[make_csv_record(str(n), field) for n, field in enumerate(expected_by_field)],
    )
    assert collect_column(read_exports(spark, path), "description", "invoice") == list(
        expected_by_field.values()
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_through_csv_writer(spark, tmp_path, quoting):
    rng = random.Random(quoting)
    rows = [
        tuple(
            "".join(rng.choices('"",, \t\r\\aÿ', k=rng.randint(1, 6))) for _ in range(4)
        )
        for _ in range(2000)
    ]
    with open(tmp_path / "a.csv", "w", encoding="latin-1", newline="") as file:
        records = [[*fields[:3], "", "", "", "", fields[3]] for fields in rows]
        csv.writer(file, quoting=quoting).writerows([HEADER.split(","), *records])
    parsed_records = read_exports(spark, str(tmp_path))
    assert collect_tuples(
        parsed_records, "invoice", "stock_code", "description", "country"
    ) == sorted(rows)


def test_missing_value_tokens_and_short_records_parse_as_null(spark, tmp_path):
    csv_lines = [",".join([token, f'"{token}"'] * 4) for token in MISSING_TOKENS]
    records = read_exports(
        spark, write_export(tmp_path / "a.csv", HEADER, *csv_lines, "NA,NA", "", " \t")
    )
    assert collect_tuples(records, *LINE_COLUMNS, "defect") == [(None,) * 9] * (
        len(csv_lines) + 1
    )


def test_malformed_records_report_defect_and_preserve_raw_line(spark, tmp_path):
    expected_defects = {
        '1,A,"SEE BOOK, PA': "unclosed quote",
        '"': "unclosed quote",
        '1,A,"ends on a doubled quote""': "unclosed quote",
        make_csv_record() + ",": "too many fields",
        HEADER: "unreadable Quantity",
        make_csv_record(quantity="1.5"): "unreadable Quantity",
        make_csv_record(quantity="9" * 20): "unreadable Quantity",
        make_csv_record(time="2023-02-29 10:00:00"): "unreadable InvoiceDate",
        make_csv_record(time="2024-03-05"): "unreadable InvoiceDate",
        make_csv_record(price="2f"): "unreadable Price",
        make_csv_record(price='"1,5"'): "unreadable Price",
        make_csv_record(customer="walk-in"): "unreadable Customer ID",
    }
    records = read_exports(
        spark, write_export(tmp_path / "a.csv", HEADER, *expected_defects)
    )
    assert dict(collect_tuples(records, "raw_line", "defect")) == expected_defects
    assert set(collect_tuples(records, *LINE_COLUMNS)) == {(None,) * 8}


def test_incomplete_header_invalidates_only_its_own_file(spark, tmp_path):
    write_export(tmp_path / "a.csv", HEADER.replace("Price", "Cost"), make_csv_record())
    write_export(tmp_path / "b.csv", make_csv_record(), HEADER, make_csv_record())
    write_export(tmp_path / "c.csv", HEADER, make_csv_record())
    assert collect_column(
        read_exports(spark, str(tmp_path)), "defect", "file_name"
    ) == ["incomplete header"] * 3 + [None]


def test_reads_large_file_split_across_partitions(cluster_like, tmp_path):
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    path = write_export(
        tmp_path / "a.csv", HEADER, *[make_csv_record(str(n)) for n in range(100, 600)]
    )
    assert collect_column(read_exports(cluster_like, path), "invoice") == [
        str(n) for n in range(100, 600)
    ]


def test_custom_time_pattern_preserves_timestamps_in_dst_gap(cluster_like, tmp_path):
    path = write_export(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record(time="3/10/2024 2:30"),
        make_csv_record(invoice="2"),
    )
    records = read_exports(
        cluster_like, path, ExportFormat(time_pattern="M/d/yyyy H:mm")
    )
    assert collect_tuples(records, "invoice_ts", "defect") == [
        (None, "unreadable InvoiceDate"),
        (at("2024-03-10 02:30"), None),
    ]


def test_multi_line_option_allows_newlines_in_quoted_fields(spark, tmp_path):
    write_export(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record(description='" two\nlines, 7"" É"'),
        "",
        make_csv_record("2") + ",x,y",
    )
    write_export(tmp_path / "b.csv", "Till," + HEADER, "T1," + make_csv_record("3"))
    records = read_exports(spark, str(tmp_path), ExportFormat(multi_line=True))
    assert collect_tuples(records, "invoice", "description", "defect") == [
        (None, None, "too many fields"),
        ("1", ' two\nlines, 7" É', None),
        ("3", "TRAY", None),
    ]


def test_restored_exports_round_trip_as_latin_1_part_files(spark, tmp_path):
    csv_lines = [HEADER, *[make_csv_record(str(n), "CRÈME") for n in range(7)]]
    archive_rows = [
        ("a=1/b%.csv", line_no, line) for line_no, line in enumerate(csv_lines, start=1)
    ] * 2
    restore_exports(
        create_literal_table(spark, archive_rows[::-1], INPUT_TABLES["export_lines"]),
        str(tmp_path / "out"),
        3,
    )
    parts = [
        path.read_bytes().decode("latin-1").splitlines()
        for path in sorted(tmp_path.rglob("part-*.txt"))
    ]
    assert parts == [
        [HEADER, *csv_lines[1:4]],
        [HEADER, *csv_lines[4:7]],
        [HEADER, csv_lines[7]],
    ]
    records = read_exports(spark, str(tmp_path / "out"))
    assert collect_tuples(records, "file_name", "invoice") == [
        ("a=1/b%.csv", str(n)) for n in range(7)
    ]


def test_ingest_reports_quarantines_and_overwrites_previous_load(store, tmp_path):
    first_path = write_export(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(),
        make_csv_record("C2"),
        make_csv_record(price="free"),
    )
    report = ingest_exports(first_path, store)
    assert report == IngestReport(
        raw_lines=4, malformed=1, clean_lines=2, customers=1, revenue=6.0
    )
    assert collect_tuples(store.read(MALFORMED_RECORDS), "file_name", "raw_line") == [
        ("a.csv", make_csv_record(price="free"))
    ]

    ingest_exports(
        write_export(tmp_path / "b.csv", HEADER, make_csv_record("9")), store
    )
    assert collect_tuples(read_purchases(store), "file_name", "invoice") == [
        ("b.csv", "9")
    ]
    assert store.read(MALFORMED_RECORDS).isEmpty()


def test_strict_ingest_fails_before_writing(store, tmp_path):
    ingest_exports(
        write_export(tmp_path / "a.csv", HEADER, make_csv_record()), store, strict=True
    )
    with pytest.raises(MalformedRecordError, match="b.csv: unreadable Price"):
        ingest_exports(
            write_export(
                tmp_path / "b.csv",
                HEADER,
                make_csv_record(),
                make_csv_record(price="free"),
            ),
            store,
            strict=True,
        )
    assert collect_column(read_purchases(store), "file_name") == ["a.csv"]


def test_file_names_are_relative_to_input_directory(spark, tmp_path):
    for name in ("north/2024-03.csv", "south/2024-03.csv", "2024-03.csv"):
        write_export(tmp_path / name, HEADER, make_csv_record())
    file_names = collect_column(read_exports(spark, str(tmp_path)), "file_name")
    assert file_names == ["2024-03.csv", "north/2024-03.csv", "south/2024-03.csv"]


@pytest.mark.parametrize(
    ("name", "lines", "reason"),
    [
        ("north/_late.csv", [HEADER, make_csv_record()], "underscore"),
        ("bare.csv", ["Invoice,InvoiceDate"], "incomplete header"),
    ],
)
def test_unusable_file_is_reported_and_fails_strict_ingest(
    store, tmp_path, name, lines, reason
):
    input_dir = tmp_path / "inbox"
    write_export(input_dir / "a.csv", HEADER, make_csv_record())
    write_export(input_dir / name, *lines)
    (file_error,) = ingest_exports(str(input_dir), store).unusable_files
    assert name in file_error and reason in file_error
    with pytest.raises(MalformedRecordError, match=reason):
        ingest_exports(str(input_dir), store, strict=True)


def test_retried_quarantine_replay_matches_load_with_all_time_patterns(
    spark, store, tmp_path
):
    recoverable = make_csv_record(time="05.03.2024 14:07")
    unrecoverable = make_csv_record(time="31.02.2024 14:07")
    records = [
        make_csv_record(),
        recoverable,
        recoverable,
        *[make_csv_record(invoice, time="3/6/2024 9:05") for invoice in ("2", "C3")],
        unrecoverable,
    ]
    path = write_export(tmp_path / "a.csv", HEADER, *records)
    ingest_exports(path, store)
    with stopped_at(SnapshotStore, "write", MALFORMED_RECORDS):
        replay_quarantine(store, TILL_FORMATS)
    assert collect_column(replay_quarantine(store, TILL_FORMATS), "outcome") == [
        "dropped",
        "malformed",
        *["recovered"] * 3,
    ]
    assert collect_column(replay_quarantine(store, TILL_FORMATS), "raw_line") == [
        unrecoverable
    ]
    assert_tables_equal(
        read_purchases(store),
        clean_transactions(read_exports(spark, path, TILL_FORMATS), keep=["file_name"]),
    )


def test_replay_scans_purchase_table_once(spark, store, tmp_path):
    row_count = 1000
    records = [
        *[make_csv_record(str(invoice)) for invoice in range(row_count)],
        make_csv_record(time="05.03.2024 14:07"),
    ]
    ingest_exports(write_export(tmp_path / "a.csv", HEADER, *records), store)
    with stages_run(spark) as stages:
        replay_quarantine(store, TILL_FORMATS)
    assert sum(stage.inputRecords() for stage in stages) // row_count == 1
    assert read_purchases(store).count() == row_count + 1


@pytest.mark.parametrize(
    "stop",
    [(recovery, "count_up_to", "lacking"), (SnapshotStore, "write", MALFORMED_RECORDS)],
)
def test_retried_replay_preserves_duplicate_lines_with_nulls(
    cluster_like, tmp_path, stop
):
    store = SnapshotStore(cluster_like, str(tmp_path / "store"))
    valid, recoverable = (
        make_csv_record("", "NA", time=time)
        for time in ("2024-03-05 14:07:00", "05.03.2024 14:07")
    )
    ingest_exports(
        write_export(tmp_path / "a.csv", HEADER, *[valid] * 2, *[recoverable] * 3),
        store,
    )
    with stopped_at(*stop):
        replay_quarantine(store, TILL_FORMATS)
    assert (
        collect_column(replay_quarantine(store, TILL_FORMATS), "outcome")
        == ["recovered"] * 3
    )
    assert replay_quarantine(store, TILL_FORMATS).isEmpty()
    assert (
        collect_tuples(read_purchases(store), "invoice", "description", "customer_id")
        == [(None, None, "7")] * 5
    )
