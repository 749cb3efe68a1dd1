"""A small, fully synthetic market dataset for tests, deliberately seeded with every kind of bad record."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.sources import tables
from tests.support import INF, NAN

SPECIAL_CHARS_TEXT = ' a,"b"/%20\n'
ASSETS = [
    ("A", "IDX", "FUND", "^FEAR", "a"),
    ("a", "IDX", "FUND", "^FEAR", "A"),
    ("007", "IDX", "FUND", "^FEAR", "007"),
    (SPECIAL_CHARS_TEXT, "A", "FUND", "^FEAR", "A"),
    ("Ünï.B", "IDX", "IDX", "^FEAR", "A"),
    ("SHORT", "IDX", "FUND", "^FEAR", "A"),
    ("FLAT", "FLAT", "FUND", None, None),
    ("", None, None, None, None),
    ("UNPRICED", "NOWHERE", "FUND", "^FEAR", "A"),
]
STOCKS = [symbol for symbol, *_ in ASSETS[:-1]]
WEEKS = [date(2017, 11, 6) + timedelta(weeks=i) for i in range(415)]


def write_input_table(output_dir: Path, table: tables.Table, rows: list[tuple]) -> None:
    """Write ``rows`` to a Parquet file using the name and schema of ``table``."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
    )


def write_market_data(output_dir: Path) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = np.random.default_rng(7)
    levels = _generate_price_levels(rng)
    write_input_table(output_dir, tables.ASSETS, ASSETS)
    write_input_table(
        output_dir,
        tables.WEEKLY_PRICES,
        _simulate_deliveries(rng, _generate_weekly_prices(rng, levels)),
    )
    write_input_table(
        output_dir,
        tables.PRICE_BARS,
        _simulate_deliveries(rng, _generate_bars(rng, levels)),
    )
    write_input_table(
        output_dir,
        tables.MACRO_SERIES,
        [(code, f'the "{code}", weekly') for code in [*_MACRO_INTERVAL_DAYS, "UNSEEN"]],
    )
    write_input_table(
        output_dir,
        tables.MACRO_OBSERVATIONS,
        _simulate_deliveries(rng, _generate_macro_observations(rng)),
    )
    write_input_table(output_dir, tables.SEARCH_EXPORTS, _generate_search_exports(rng))
    write_input_table(
        output_dir,
        tables.SIGNAL_ROWS,
        _simulate_deliveries(rng, _generate_signals(rng)),
    )
    write_input_table(output_dir, tables.SERIES_FILES, SERIES_FILES)
    write_input_table(output_dir, tables.BAR_DOWNLOADS, DOWNLOADS)
    return str(output_dir)


def _simulate_deliveries(rng: np.random.Generator, records: list[tuple]) -> list[tuple]:
    """Turn ``(key, time, *values)`` into a shuffled feed with duplicates, late arrivals and corrections (some invalid)."""
    arrivals = []
    for key, event_time, *values in records:
        day_start = datetime.combine(event_time, time())
        arrivals.append(
            (
                key,
                event_time,
                *values,
                day_start + timedelta(days=400 if rng.random() < 0.01 else 8),
            )
        )
        if rng.random() < 0.04:
            field_idx = rng.integers(len(values))
            corrections = (
                [None, -5]
                if isinstance(values[field_idx], int)
                else [None, NAN, INF, *[values[field_idx] * 1.01] * 2]
            )
            values[field_idx] = corrections[rng.integers(len(corrections))]
            arrivals.append(
                (
                    key,
                    event_time,
                    *values,
                    day_start + timedelta(days=int(rng.integers(9, 500))),
                )
            )
    feed = [
        (3 * i, *row) for i, row in enumerate(sorted(arrivals, key=lambda row: row[-1]))
    ]
    feed += feed[::25]
    return [feed[index] for index in rng.permutation(len(feed))]


def _generate_price_levels(rng: np.random.Generator) -> dict[str, np.ndarray]:
    market_returns = rng.normal(0.001, 0.02, len(WEEKS))
    returns = {
        symbol: market_returns + rng.normal(0, 0.025, len(WEEKS))
        for symbol in [*STOCKS, "FUND", "^FEAR"]
    }
    returns |= {
        "IDX": market_returns,
        "a": returns["A"] + rng.normal(0, 0.01, len(WEEKS)),
        "FLAT": 0 * market_returns,
    }
    levels = {
        symbol: 50 * np.cumprod(1 + weekly_returns)
        for symbol, weekly_returns in returns.items()
    }
    levels["Ünï.B"][[100, 101, 250]] = 0.0, 0.0, 4000.0
    levels["007"][200:215] = levels["007"][200]
    return levels


def _generate_weekly_prices(
    rng: np.random.Generator, levels: dict[str, np.ndarray]
) -> list[tuple]:
    prices = [
        (symbol, week, float(level))
        for symbol, series in levels.items()
        for week, level in list(zip(WEEKS, series))[-40 if symbol == "SHORT" else 0 :]
        if rng.random() > 0.005
    ]
    return prices + [
        (symbol, week + timedelta(days=2), level * 1.002)
        for symbol, week, level in prices[::90]
    ]


def _generate_bars(
    rng: np.random.Generator, levels: dict[str, np.ndarray]
) -> list[tuple]:
    bars = []
    for symbol in [*STOCKS, "IDX"]:
        for week_idx, (week, level) in enumerate(zip(WEEKS, levels[symbol].tolist())):
            is_halted = symbol == "Ünï.B" and 30 <= week_idx < 34
            for hours in (
                [] if is_halted else [0, 100, 167.99] if symbol == "IDX" else [16, 112]
            ):
                open_px = level * rng.normal(1, 0.01)
                volume = 0 if symbol == "FLAT" else int(rng.integers(2**33))
                bar_ts = datetime.combine(week, time()) + timedelta(hours=hours)
                bars.append(
                    (
                        symbol,
                        bar_ts,
                        open_px,
                        max(open_px, level) * 1.005,
                        min(open_px, level),
                        level,
                        volume,
                    )
                )
    return bars


_MACRO_INTERVAL_DAYS = {"YLD10": 3, "YLD02": 3, "POLRATE": 30, "PRICEIX": 31}


def _generate_macro_observations(rng: np.random.Generator) -> list[tuple]:
    return [
        (
            code,
            WEEKS[0] + timedelta(days=day),
            1.0 + day // 100 % 7 if code == "POLRATE" else rng.normal(5, 0.3),
        )
        for code, interval_days in (_MACRO_INTERVAL_DAYS | {"UNLISTED": 200}).items()
        for day in range(0, 7 * len(WEEKS), interval_days)
    ]


def _generate_search_exports(rng: np.random.Generator) -> list[tuple]:
    exports = []
    for export_id, symbol in enumerate(STOCKS * 2):
        months = [
            f"{2017 + month // 12}-{month % 12 + 1:02d}"
            for month in range(9, 108 if export_id >= 8 else 60)
        ]
        lines = [
            f"{month},{rng.integers(101)}" for month in months if month != "2020-05"
        ]
        lines += [
            "2019-03,<1",
            "2019-04, 7 ,x",
            "2019-13,5",
            "# note",
            "",
            "2021-06,1000",
        ]
        text = ["\n", "\r\n"][export_id % 2].join(
            ["﻿Title", "", "Month,interest", *lines]
        )
        exports.append(
            (
                export_id,
                symbol,
                None if export_id == 15 else text,
                datetime(2025, 1, 1 + 5 * export_id % 28),
            )
        )
    return exports


def _generate_signals(rng: np.random.Generator) -> list[tuple]:
    """Return signals with very different scales, constant and fully or partly duplicated columns, and a constant label."""
    rows = []
    for symbol, n in {
        "A": 330,
        "a": 301,
        "007": 290,
        SPECIAL_CHARS_TEXT: 285,
        "FLAT": 250,
        "Ünï.B": 175,
        "SHORT": 1,
    }.items():
        x = rng.normal(size=(n, 20))
        x[:, 1] = x[:, 0] + 0.4 * x[:, 1]
        x[:, 4] = x[:, 1] + 0.3 * x[:, 4]
        label = 0.01 * (
            x[:, 0]
            - x[:, 9]
            + x[:, 3] ** 2
            + x[:, 2] * x[:, 9]
            - 1
            + rng.normal(size=n)
        )
        if symbol == "a":
            x[:, 10], x[:, 11], x[:-30, 13] = 0.1, x[:, 9], x[:-30, 0]
        if symbol == "007":
            x[:-25, 6], x[:, 7] = 0.3, x[:, 2] - x[:, 3]
        x[:, 15], x[:, 17] = 4000 + 50 * x[:, 15], 1e-8 * x[:, 17]
        values = np.column_stack(
            [x, np.full(n, 0.01) if symbol == "FLAT" else label.round(3)]
        )
        rows += [(symbol, week, *row) for week, row in zip(WEEKS[-n:], values.tolist())]
    return rows


SERIES_FILES = [
    (
        1,
        "a.csv",
        None,
        '﻿,^x,"b, ""c"""\r\n2024-01-02,1,"2.5"\r\n2024-01-02, 3 \r\nnote\r\n\r\n2024-01-20,.,1e2,9',
    ),
    (
        2,
        "b.csv",
        "mean",
        'Date,v,v\n"2024-01-01 15:00:00",1,"1,204.5"\n2024-01-01,-.5,inf\n2024-02-30,1,1\n',
    ),
    (
        3,
        "c.csv",
        "ffill",
        "t,\n2024-01-09,\n2024-01-03,+4.\n2024-01-01,NaN\n2024-01-10 24:00:00,1\n2024-01-11,1e999",
    ),
    (4, "d.csv", "median", "t,v\n2024-01-01,1"),
    (5, "e.csv", "last", "t,v"),
    (6, "f.csv", "last", None),
]

_DOWNLOAD_FIELDS = ["Volume", "Adj Close", "Close", "High", "Low", "Open"]
DOWNLOADS = [
    (
        1,
        ["a", "A", "A", None],
        [
            None,
            *[(field, "A") for field in _DOWNLOAD_FIELDS],
            ("Close", "A"),
            ("Close", "a"),
            (None, "a"),
        ],
        [
            (date(2025, 10, 6), [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]),
            (None, [1.0] * 9),
            None,
            (date(2026, 2, 2), [0.0, 10.0, 0.0, NAN, 40.0]),
            (date(2025, 10, 6), [0.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0, 17.0]),
        ],
    ),
    (
        2,
        ["A"],
        [(field, "A") for field in _DOWNLOAD_FIELDS],
        [(date(2025, 10, 6), None), (date(2026, 2, 2), [7.0])],
    ),
    (3, ["A"], None, None),
]
