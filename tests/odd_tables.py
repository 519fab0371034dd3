"""Generate small input tables that cover edge cases. All rows, including corrupt ones, are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import HEADER, at, make_invoice_line, write_table
from tillstone.schema import INPUT_TABLES

SKEWED_CUSTOMER_ID = 4417.0

# Snapshot cutoffs, adjacent timestamps, and times skipped or repeated by DST transitions in New York.
_EDGE_CASE_TIMESTAMPS = [
    at("2024-01-01"),
    at("2024-07-01"),
    at("2024-06-30 23:59:59.999999"),
    at("2024-07-01 00:00:00.000001"),
    at("2024-10-01"),
    at("2024-03-10 02:30"),
    at("2024-11-03 01:30"),
]
_EDGE_CASE_VALUES = {
    "invoice": [None, "", "c7", " C7", "C7", "1"],
    "stock_code": [None, "", " P1", "p1", "\U0001f600", "～"],
    "description": [None, "", "two\nlines", "é", "é"],
    "quantity": [None, 0, -2, 5000],
    "invoice_ts": [None, *_EDGE_CASE_TIMESTAMPS],
    "price": [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 0.545, 1.015, 0.00001],
    "customer_id": [None, math.nan, math.inf, 9.9, -3.5, 0.0, 9876543210.0],
    "country": [None, "", "unknown", "aldermark", "Brevonia "],
}
_CALLERS = [None, "web", "unknown"]
_EDGE_CASE_IDS = [
    None,
    "",
    " 9",
    "9.0",
    "009",
    "\t010.0 ",
    "0",
    "999999",
    "x" * 500,
    "900",
    "901",
]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return at("2023-06-01") + timedelta(minutes=rng.randrange(580 * 24 * 60))


def _random_requested_id(rng: random.Random) -> str | None:
    return rng.choice([rng.choice(_EDGE_CASE_IDS), "4417", str(rng.randint(1, 70))])


def generate_edge_case_lines() -> list[dict]:
    """Generate about 2,500 raw invoice lines with edge-case values, skewed so one customer has a third of them."""
    rng = random.Random(7)
    lines = []
    for invoice in range(450):
        invoice_ts = _random_timestamp(rng)
        product_group_start = rng.randrange(8) * 5
        is_cancelled = rng.random() < 0.1
        invoice_fields = {
            "invoice": f"{'C' * is_cancelled}{invoice}",
            "customer_id": (
                SKEWED_CUSTOMER_ID if invoice % 3 == 0 else float(rng.randint(1, 60))
            ),
            "invoice_ts": invoice_ts,
            "country": rng.choice(["Aldermark", "Aldermark", "Brevonia", "Corvia"]),
        }
        for product in [
            *rng.sample(
                range(product_group_start, product_group_start + 5), rng.randint(1, 5)
            ),
            rng.randrange(40, 200),
        ]:
            overrides = {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.02
            }
            item_fields = {
                "stock_code": f"P{product}",
                "quantity": rng.randint(1, 9),
                "price": 0.05 * (product + 1),
            }
            load_delay = timedelta(hours=rng.choice([-3, 5, 5, 5, 5, 24, 48, 49, 2000]))
            lines.append(
                make_invoice_line(
                    **{**invoice_fields, **item_fields, **overrides},
                    loaded_at=invoice_ts + load_delay,
                )
            )
    lines += [
        make_invoice_line(invoice="wide", customer_id=5.0, stock_code=f"P{product}")
        for product in range(300)
    ]
    lines += [
        make_invoice_line(customer_id=900.0, invoice="C900"),
        make_invoice_line(
            customer_id=901.0, invoice=None, stock_code=None, country=None
        ),
        make_invoice_line(customer_id=902.0, invoice_ts=None),
    ]
    return lines + [
        {**duplicate, "loaded_at": duplicate["loaded_at"] + timedelta(days=40)}
        for duplicate in rng.sample(lines, 90)
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    malformed_lines = [
        "",
        "   ",
        "5,P1",
        '5,P1,"open, 1',
        HEADER,
        "5,P1,x,two",
        "5,P1,x,1,2024-02-30 10:00:00,1,1,A",
        "," * 9,
    ]
    columns_by_file = {
        "plain.csv": HEADER.split(","),
        "till 100%+[2].csv": ["Till", *reversed(HEADER.split(","))],
        "no country.csv": HEADER.split(",")[:-1],
    }
    rows = [
        {
            "file_name": "headless.csv",
            "line_no": 2,
            "raw_line": "1,P1,x,1,2024-01-01 10:00:00,1,1,A",
        }
    ]
    for file_name, columns in columns_by_file.items():
        csv_lines = [",".join(columns), *malformed_lines]
        for index in range(60):
            fields = {
                "Invoice": rng.choice([str(index // 3), f"C{index}", '"NA"']),
                "StockCode": f"P{index % 7}",
                "Description": rng.choice(
                    ['"£ 7"" FRAME, RED"', '9" TRAY', " ÉCRU ", "#N/A N/A"]
                ),
                "Quantity": rng.choice(["1", "3", "12", "-1", "NULL"]),
                "InvoiceDate": rng.choice(
                    [f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}"] * 5 + [""]
                ),
                "Price": rng.choice(["1.5", "2", "0.125", "1e1", "nan"]),
                "Customer ID": rng.choice(["9.0", "10", "11.9", "12.0", "13", ""]),
                "Country": rng.choice(["Aldermark", '"Brevonia"']),
                "Till": "T1",
            }
            csv_lines.append(",".join(fields[column] for column in columns))
        rows += [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for line_no, line in enumerate(csv_lines, start=1)
        ]
    return rows + rng.sample(rows, 60)


def _generate_requests(rng: random.Random, count: int, make_payload) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "caller": rng.choice(_CALLERS),
            **make_payload(),
        }
        for request_id in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(11)
    metrics = [
        None,
        "monetary",
        "frequency",
        "recency_days",
        "rfm_score",
        "",
        "Monetary",
    ]
    build_runs = [
        ("2022-01-01", None),
        ("2024-01-02", "2024-01-01"),
        ("2024-02-01", "2024-01-01 18:00:00"),
        ("2024-03-01", "2024-02-30"),
        ("2024-03-02", " 2024-03-01"),
        ("2024-08-01", ""),
        ("2025-06-01", "2024-05-05"),
        ("2025-06-01", "2024-05-05 12:00:00"),
    ]

    def make_batch_payload() -> dict:
        return {
            "customer_ids": rng.choice(
                [
                    None,
                    *[
                        [_random_requested_id(rng) for _ in range(size)]
                        for size in range(9)
                    ],
                ]
            )
        }

    return {
        "invoice_lines": generate_edge_case_lines(),
        "export_lines": _generate_export_lines(rng),
        "lookup_requests": _generate_requests(
            rng, 400, lambda: {"customer_id": _random_requested_id(rng)}
        ),
        "batch_requests": _generate_requests(rng, 60, make_batch_payload),
        "top_requests": _generate_requests(
            rng,
            60,
            lambda: {
                "top_n": rng.choice([None, -1, 0, 3, 2**31 - 1]),
                "metric": rng.choice(metrics),
            },
        ),
        "offer_outcomes": [
            {
                "offer_id": offer_id,
                "customer_id": _random_requested_id(rng),
                "offered_at": _random_timestamp(rng),
                "responded": rng.choice([None, True, False]),
            }
            for offer_id in range(300)
        ],
        "build_runs": [
            {
                "run_id": run_id,
                "started_at": at(started_at),
                "snapshot_arg": snapshot_arg,
            }
            for run_id, (started_at, snapshot_arg) in enumerate(build_runs)
        ],
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> Path:
    """Write each input table as a directory of Parquet files. Tables missing from `tables` are written empty."""
    for name in INPUT_TABLES:
        for part in range(files):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::files],
            )
    return output_dir
