"""Small edge-case input tables. All data is synthetic, and much of it is intentionally corrupt."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import bar, epoch_seconds, write_parquet
from volmill.schemas import QUOTE_FIELDS
from volmill.sources.bar_folder import object_key
from volmill.sources.datasets import INPUT_TABLES, table_path

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    "NA",
    "B/C=D",
    "É Ω",
    "007",
    "1e3",
    "A*[x]",
    " AAA",
    "",
    None,
]
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
LONG_HEADER = "ticker,volume,open,close,high,low,window_start,transactions"


def _inject_edge_cases(
    row: dict, edge_cases: dict[str, list], rng: random.Random, probability: float
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < probability
    }


def _generate_quotes(rng: random.Random) -> list[dict]:
    days = [
        date(2006, 12, 29),
        date(2007, 1, 2),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 3, 27),
    ]
    days += [
        date(2025, 1, 30) + timedelta(offset)
        for offset in (0, 1, 2, 4, 5, 12, 20, 21, 32, 33)
    ]
    edge_cases = {
        **dict.fromkeys(("price_strike", "vega", "bid", "ask"), EDGE_CASE_NUMBERS),
        **dict.fromkeys(
            ("stocks_id", "c_date", "option_symbol", "ingestion_id"), [None]
        ),
        "expiration_date": [None, date(2025, 2, 21)],
        "iv": [*EDGE_CASE_NUMBERS, 0.01, 5.0, 9.0],
        "delta": [*EDGE_CASE_NUMBERS, 0.2, 0.5, -0.2, -0.8, 1.5],
        "underlying_price": [*EDGE_CASE_NUMBERS, 90.0, 120.0, 900.0],
        "dte": [None, -3, 0, 1, 730, 1461],
        "call_put": [None, "c", "p", "call", "C ", ""],
        "symbol": EDGE_CASE_SYMBOLS,
    }
    clean = [
        {
            "symbol": symbol,
            "stocks_id": stocks_id,
            "c_date": day,
            "expiration_date": day + timedelta(dte),
            "option_symbol": f"{stocks_id}-{dte}-{side}-{strike}",
            "price_strike": strike,
            "call_put": side,
            "iv": round(
                0.2 + stocks_id / 50 + (100 - strike) / 500 + rng.random() / 25, 4
            ),
            "delta": round(0.5 + (100 - strike) / 70 - (side == "P"), 2),
            "vega": round(rng.uniform(0.05, 0.9), 2),
            "bid": (
                bid := round(
                    max((100 - strike) * (1 if side == "C" else -1), 0)
                    + rng.uniform(1, 6),
                    2,
                )
            ),
            "ask": round(bid + rng.choice([0, 0.01, 0.05, 0.5]), 2),
            "underlying_price": 100.0 + stocks_id % 2 * 1.5,
            "dte": dte,
            "ingestion_id": rng.randrange(70),
        }
        for stocks_id, symbol in ((-1, "AAA"), (2, "NA"), (3, "B/C=D"), (4, "QZINDX"))
        for day in days
        for dte in rng.sample([0, 7, 14, 30, 45, 90, 200, 520], rng.randint(1, 7))
        for strike in rng.sample(
            [30.0, 80.0, 90.0, 95.0, 100.0, 105.0, 115.0, 150.0], rng.randint(1, 7)
        )
        for side in "CP"
    ]
    rows = (
        clean
        + rng.choices(clean, k=500)
        + [clean[len(clean) // 2], clean[len(clean) // 2 ^ 1]] * 300
    )
    rng.shuffle(rows)
    return [
        _inject_edge_cases(row, edge_cases, rng, 0.02)
        | {"ingest_seq": 7 * n - 50, "received_at": NOON + timedelta(hours=n % 2100)}
        for n, row in enumerate(rows)
    ]


def _responses(quotes: list[dict], rng: random.Random) -> list[dict]:
    edge_cases = {
        **dict.fromkeys(
            ("iv", "delta", "price_strike"),
            ["n/a", "0.5", None, True, [1], {"a": 1}, 1, 2.5e-7],
        ),
        **dict.fromkeys(("dte", "stocks_id"), [30.0, 1.5, "7", 2**70, -(2**63)]),
        **dict.fromkeys(
            ("c_date", "expiration_date"),
            ["2025-02-30", "2025-02-03T16:00:00", "2025-2-3", 20250203],
        ),
        "option_symbol": ["", ' "x", ', 5],
    }

    def make_record() -> dict:
        row = rng.choice(quotes)
        fields = {
            name: row[name]
            for name in QUOTE_FIELDS.names
            if row[name] not in EDGE_CASE_NUMBERS
        }
        corrupted = _inject_edge_cases(fields, edge_cases, rng, 0.1) | {"remark": "]"}
        return {
            rng.choice([name, name.title(), name.upper()]): value
            for name, value in corrupted.items()
        }

    bodies = [
        json.dumps([make_record() for _ in range(15)], default=str) for _ in range(12)
    ]
    valid = bodies[0]
    bodies += [
        valid,
        f" \n{valid}\n",
        valid[:-1],
        valid[:200],
        valid + " x",
        valid * 2,
        valid + "]",
        f"{valid},[]",
    ]
    bodies += [
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "null",
        "{}",
        '{"iv": 1}',
        '[{"iv": 1}, 2]',
        '[{"iv": 1}, null]',
        "<p>",
    ]
    request = {
        "side": "C",
        "chunk_start": NOON.date(),
        "chunk_end": NOON.date(),
        "received_at": NOON,
    }
    rows = [
        request | {"response_id": 99 - n, "symbol": f"S{n % 28}", "body": body}
        for n, body in enumerate(bodies)
    ]
    rows[2]["fetch_error"] = "timed out"
    return rows


def _generate_ledger(rng: random.Random) -> list[dict]:
    edge_cases = dict.fromkeys(
        ("start_date", "end_date"), [None, "", "2025-02-30", "2025-1-5", "2025-01-05 "]
    )
    rows = []
    for ingestion_id in [*range(1, 60), 2**63 - 1]:
        start = date(2025, 1, 1) + timedelta(rng.randrange(200))
        row = {
            "id": ingestion_id,
            "symbol": rng.choice(["AAA", "AAA", "aaa", None]),
            "start_date": str(start),
            "end_date": str(start + timedelta(rng.choice([-1, 0, 3, 10, 30, 31, 62]))),
            "dte_lo": rng.choice([0, 0, None]),
            "abs_lo": rng.choice([0.2, 0.2, math.nan]),
            "nrows": rng.choice([None, 0, *range(35, 50)]),
            "status": rng.choice(["OK", "ok", "ERROR:timed out", "err", "SKIP", None]),
            "created_at": NOON,
        }
        rows.append(_inject_edge_cases(row, edge_cases, rng, 0.08))
    return rows


def _generate_bars(rng: random.Random) -> list[dict]:
    boundary_times = [
        "09:28:59",
        "09:29:00",
        "09:30:00",
        "15:59:00",
        "15:59:01",
        "16:00:00",
        "16:00:59",
        "16:01:00",
        "23:55:00",
    ]
    rows = []
    for ticker in ("AAA", "QZINDX", "NA", "FLAT"):
        for day in (
            date(2025, 1, 27) + timedelta(offset)
            for offset in range(45)
            if rng.random() < 0.9
        ):
            morning_times = [
                f"10:{minute:02d}:00" for minute in rng.sample(range(40), 12)
            ]
            for time in ("00:05:00", *morning_times, *rng.sample(boundary_times, 4)):
                close = (
                    50.0
                    if ticker == "FLAT"
                    else round(rng.gauss(100, 0.5) * rng.choice([1] * 30 + [1.1]), 2)
                )
                row = bar(f"{day}T{time}", close, ticker)
                rows.append(
                    row
                    | {
                        "window_start": row["window_start"]
                        // rng.choice([1, 10**3, 10**6, 10**9])
                    }
                )
    rows += [
        bar(f"2025-03-10T{m // 60:02d}:{m % 60:02d}", 20 + m % 7, "FULL")
        for m in range(540, 980)
    ]
    rows += [
        row | {"close": row["close"] + rng.choice([0, 0.25])}
        for row in rng.sample(rows, 300)
    ]
    edge_cases = {
        **dict.fromkeys(("close", "high", "low"), EDGE_CASE_NUMBERS),
        "window_start": [
            None,
            0,
            -1,
            -(2**63),
            2**63 - 1,
            999_999_999,
            17_042_057_400,
            4_102_444_800,
            4_102_444_801,
        ],
        "ticker": EDGE_CASE_SYMBOLS,
        "volume": [None],
        "source_file": [
            "patch.parquet",
            "2025-02-30.parquet",
            "x2025-03-14 [b]*.parquet",
            "#25-01-02_2025-03-05",
        ],
    }
    return [
        (
            row
            if row["ticker"] == "FLAT"
            else _inject_edge_cases(row, edge_cases, rng, 0.015)
        )
        for row in rows
    ]


def _generate_bar_delivery(rng: random.Random) -> tuple[list[dict], list[dict]]:
    headers = [
        LONG_HEADER,
        "ticker,t,o,h,l,c,v,n,vw",
        "window_start,close,ticker",
        "ticker",
        "Ticker,close",
        None,
    ]
    days = [date(2025, 2, 7) + timedelta(offset) for offset in range(26)]
    keys = [
        *map(object_key, days),
        "2025/03/2025-02-11.csv.gz",
        "2025/03/2025-03-06.csv.gz.tmp",
        "../notes.txt",
    ]
    listing = [
        {"object_key": key, "header_line": headers[n % 6], "modified_at": NOON}
        for n, key in enumerate(keys)
    ]
    listing[12]["read_error"] = "cut short"
    edge_cases = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1.5",
        "-3",
        "+4",
        "1e2",
        "9" * 19,
        '"5"',
    ]
    lines = []
    for file, day in zip(
        [*listing, {"object_key": "unlisted", "header_line": None}],
        days + days[:4],
        strict=True,
    ):
        columns = (file["header_line"] or LONG_HEADER).split(",")
        for minute in range(rng.choice([0, 25, 25, 25])):
            start = epoch_seconds(f"{day}T10:{minute:02d}")
            row = dict.fromkeys(columns, str(rng.randint(95, 105)))
            row |= {
                "window_start": str(start * 10**9 + 1),
                "t": rng.choice([str(start * 1000)] * 9 + ["9" * 16]),
            }
            row = _inject_edge_cases(
                row, dict.fromkeys(columns, edge_cases), rng, 0.1
            ) | {"ticker": rng.choice(EDGE_CASE_SYMBOLS[:-1])}
            text = ",".join(row[name] for name in columns)
            text = rng.choice(
                [text] * 12 + [None, "", text + ",", text[:7], file["header_line"]]
            )
            lines += [
                {"object_key": file["object_key"], "line_text": text}
            ] * rng.choice([1, 1, 2])
    return listing, [line | {"line_id": n} for n, line in enumerate(lines)]


def _generate_quote_archive(rng: random.Random) -> tuple[list[dict], list[dict]]:
    numeric_strings = [
        "30",
        "+30.0",
        "3e1",
        "30.5",
        " 30",
        "1,5",
        "n/a",
        "nan",
        "",
        "1e999",
        "1e-30",
    ]
    numeric_strings += [str(2**53 + 1), str(2**63)]
    values_by_type = {
        "string": [
            *numeric_strings,
            "2025-01-06",
            "2025-01-06 16:00:00",
            "2025-02-30",
            "01/06/2025",
            "c",
        ],
        "bigint": [30, -(2**63), 2**63 - 1, 1_736_121_600_000_000_000],
        "double": [30.0, 30.5, 2.0**63, -(2.0**63), *EDGE_CASE_NUMBERS],
        "date": [date(2025, 1, 6)],
        "timestamp": [
            NOON + timedelta(hours=11.9),
            datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        ],
    }
    column_names = [
        "symbol",
        *QUOTE_FIELDS.names,
        "Bid",
        "DTE",
        " iv",
        "a.b c",
        "row_id",
        None,
    ]
    listing = [
        {"file_id": 0},
        {"file_id": 1, "file_columns": [{"name": "iv", "type": "double"}]},
    ]
    rows = [{"file_id": 0}]
    for file_id in range(2, 9):
        dtypes = [*values_by_type, "string", "double", "void", "DOUBLE"]
        schema = [
            {"name": name, "type": rng.choice(dtypes)}
            for name in rng.sample(column_names, 16)
        ]
        listing.append(
            {
                "file_id": file_id,
                "symbol": [None, "", "B/C=D"][file_id % 3],
                "file_columns": schema,
            }
        )
        for row_file_id in [file_id] * 40 + [99]:
            cells = [
                {
                    f"{dtype}_value": rng.choice(values)
                    for dtype, values in values_by_type.items()
                }
                for _ in schema
            ]
            rows.append(
                {
                    "file_id": row_file_id,
                    "cells": rng.choice(
                        [cells] * 9 + [None, cells[:5], [None, *cells]]
                    ),
                }
            )
    return listing, [row | {"row_id": n} for n, row in enumerate(rows)]


def write_edge_case_tables(folder: Path) -> str:
    """Write all input tables with edge-case data to the folder and return its path."""
    rng = random.Random(7)
    quotes, (listing, lines) = _generate_quotes(rng), _generate_bar_delivery(rng)
    raw_symbols = [
        *EDGE_CASE_SYMBOLS,
        "\taaa\N{NO-BREAK SPACE}",
        " ",
        "ticker",
        "QZINDX\N{IDEOGRAPHIC SPACE}",
        "UNQUOTED",
    ]
    output_files = [f"all_min2025-02-{day:02d}.parquet" for day in range(1, 31)] + [
        "all_min2025-03-03.parquet.tmp"
    ]
    tables = {
        "option_quotes": quotes,
        "quote_responses": _responses(quotes, rng),
        "ingestions": _generate_ledger(rng),
        "minute_bars": _generate_bars(rng),
        "bar_files": listing,
        "bar_file_lines": lines,
        "watchlist": [
            {"symbol": symbol, "sector": rng.choice(["Fuel", "chips", None])}
            for symbol in raw_symbols
        ],
        "market_holidays": [
            {"holiday_date": date(2025, *day)}
            for day in ((1, 1), (2, 17), (2, 17), (2, 15))
        ],
        "rv_outputs": [
            {"file_name": name, "written_at": NOON} for name in output_files
        ],
    }
    tables["quote_files"], tables["quote_file_rows"] = _generate_quote_archive(rng)
    for name, rows in tables.items():
        write_parquet(Path(table_path(str(folder), name)), rows, INPUT_TABLES[name])
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write all input tables with no rows to the folder and return its path."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(Path(table_path(str(folder), name)), [], schema)
    return str(folder)
