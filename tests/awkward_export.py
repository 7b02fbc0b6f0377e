"""Generate a small export with every edge case the tables allow and a few heavily skewed keys.

All data is synthetic, including the deliberately malformed responses.
"""

import itertools
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from closebell import tables
from tests.builders import (
    NOW,
    make_arrow_table,
    at,
    jan,
    file_log_row,
    price,
    quote,
    run_log_row,
    weekdays,
)

LISTED_EXCHANGES = ["AB", "A", "ABX", "Ö/%+ 1", "IDLE"]
SYMBOLS = {
    "AB": ["C", "NULL", "00731", "Q&Z", "WIDE", "HALTED"],
    "A": ["BC", "bc", "BC ", "WIDE"],
    "ABX": ["株", "𝒳", "", "WIDE"],
    "Ö/%+ 1": ["7E3"],
    "GONE": ["WIDE"],
}
DAYS = [day for day in weekdays(date(2022, 12, 1), 400) if day <= NOW.date()]
HOLIDAY_TIMES = [
    None,
    at(jan(15), 9, 30),
    at(jan(15), 0),
    at(jan(13), 0),
    at(DAYS[9], 23),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "<R><L><Q Symbol='C' Close='1'/></L>",
    "<R><L></R></L>",
    "<R Message='busy'/>",
    "<R><L><Q/></L></R>",
    "<R><L><Q Symbol='C'/></L><L><Q Symbol='&#67;'/></L></R>",
    "<R><L><Q Symbol='C' Open='1,5' Low='' Volume='1e19'/></L></R>",
    "<R><L><Q Symbol='C' Name='a & b'/></L></R>",
]


def write_edge_case_export(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    payloads = list(_generate_payloads(rng))
    _write(
        folder,
        exchanges=[{"se": se} for se in LISTED_EXCHANGES],
        bank_holidays=[{"se_bank_holiday": timestamp} for timestamp in HOLIDAY_TIMES],
        quote_payloads=payloads,
        applied_fetches=_sample_applied_fetches(rng, payloads),
        eod_quotes=_generate_history(rng),
        src_file_log=_generate_file_log(rng),
        src_db_log=_generate_run_log(rng),
        alert_rules=_generate_rules(rng),
    )


def write_empty_export(folder: Path) -> None:
    _write(folder)


def _write(folder: Path, **rows_by_table) -> None:
    for spec in tables.EXPORTED_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            spec.export_path(str(folder)),
        )


def _generate_history(rng: random.Random) -> Iterator[dict]:
    market_returns = [rng.gauss(0, 0.05) for _ in DAYS]
    for se, symbols in SYMBOLS.items():
        for i, symbol in enumerate(symbols):
            close = 20.0
            listing_period = slice(
                rng.choice([0, 0, 30]), rng.choice([None, None, -15])
            )
            for day, market_return in list(zip(DAYS, market_returns))[listing_period]:
                log_return = (
                    rng.gauss(0, 0.05)
                    if i % 3 == 2
                    else market_return + rng.gauss(0, 0.003)
                )
                close *= 1 if symbol == "HALTED" else math.exp(log_return)
                if rng.random() > 0.01:
                    yield from _generate_loads(
                        rng, quote(day, round(close, 1), symbol, se)
                    )
    for minute in range(1200):
        loaded_at = at(date(2023, 11, 30), 18) + timedelta(minutes=minute, seconds=1)
        yield quote(
            date(2023, 11, 30), rng.choice([20, 20, 21, None]), "C", "AB", loaded_at
        )
    yield from [quote(DAYS[3], 19, "WIDE", "A", at(DAYS[3], 23))] * 1200
    yield quote(jan(13), 20, "C", "AB")
    yield from (
        quote(jan(17), 5, "BC", "A", NOW + timedelta(hours=delay)) for delay in (0, 3)
    )


def _generate_loads(rng: random.Random, row: dict) -> Iterator[dict]:
    row["volume"] = rng.choices(
        [100, 120, 900, 0, -5, None, 2**40], [40, 40, 3, 1, 1, 1, 1]
    )[0]
    load_hours = rng.choices([[16], [11], [11, 16], [18, 900, 5000]], [30, 2, 3, 2])[0]
    for hour in [12] if row["eod_date"].day == 6 else load_hours:
        loaded_row = {
            **row,
            "load_date": at(row["eod_date"], 0) + timedelta(hours=hour),
        }
        if rng.random() < (0.01 if len(load_hours) == 1 else 0.2):
            bad_price = rng.choice([None, 0, -1, row["close"] + 1])
            loaded_row[rng.choice(tables.PRICES)] = price(bad_price)
        yield loaded_row


def _generate_payloads(rng: random.Random) -> Iterator[dict]:
    def make_response(
        se: str, day: date, fetched_at: datetime, date_key: str | None = None
    ) -> dict:
        fetch_ms = int(
            fetched_at.replace(tzinfo=ZoneInfo("America/New_York")).timestamp() * 1000
        )
        is_malformed = rng.random() < 0.3
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if is_malformed
            else _generate_snapshot_xml(rng, se)
        )
        date_key = f"{day:%Y%m%d}" if date_key is None else date_key
        return {
            "se": se,
            "quote_date": date_key,
            "fetch_ms": fetch_ms,
            "payload": payload,
        }

    for se, day in itertools.product([*SYMBOLS, "ab", ""], DAYS[::17] + DAYS[-4:]):
        for hours in rng.sample(
            [3, 4, 9, 10, 11.5, 13, 16.99, 17, 60], rng.randint(1, 4)
        ):
            n_copies = rng.choice([1, 1, 2])
            yield from [
                make_response(se, day, at(day, 0) + timedelta(hours=hours))
            ] * n_copies
    for date_key in ["20230230", "2024-01-16", "240116", "", "2024011"]:
        yield make_response("AB", jan(16), NOW, date_key)
    for second in range(1, 300):
        yield make_response("AB", jan(16), at(jan(16), 14) + timedelta(seconds=second))


def _generate_snapshot_xml(rng: random.Random, se: str) -> str:
    symbols = [symbol for symbol in SYMBOLS.get(se, []) if rng.random() < 0.85] + [
        "FRESH"
    ]
    closes = [
        "Close='20'",
        "Close=' 20.0 '",
        'Close="2.5E1"',
        "Close='+.00005'",
        "close='3'",
    ]
    volumes = ["Volume='100'", "Volume='100.5'", "Volume='-2.5'", ""]
    quotes = "".join(
        f"<ITEM Symbol={quoteattr(symbol)} {rng.choice(closes)} {rng.choice(volumes)}/>\r\n"
        for symbol in symbols
    )
    return f"<?xml version='1.0'?><R xmlns='urn:x'><N/><L><!-- <Q/> -->{quotes}</L></R>"


def _sample_applied_fetches(rng: random.Random, payloads: list[dict]) -> list[dict]:
    sample = rng.sample(payloads, len(payloads) // 4)
    return list({(row["se"], row["quote_date"]): row for row in sample}.values())


def _generate_file_log(rng: random.Random) -> Iterator[dict]:
    seq_numbers = itertools.count(5, 3)
    for se, day in itertools.product([*SYMBOLS, "ab"], DAYS):
        for hour in rng.choices([[], ["00"], ["16"], ["00", "16"]], [2, 10, 1, 1])[0]:
            null_dates = [None] if se == "ABX" else []
            yield file_log_row(
                next(seq_numbers),
                day,
                rng.choices(["Y", "N", None, "y"], [10, 5, 1, 1])[0],
                file_extraction_id=f"{day:%Y%m%d}-{hour}:00:00{se}",
                file_extraction_date=rng.choice(
                    [day] * 20 + [day - timedelta(1), *null_dates]
                ),
                data_package_id=rng.choice(["DP001"] * 15 + ["DP002"]),
                file_processed_date=rng.choice(
                    [None, at(day, 16) + timedelta(seconds=rng.uniform(-9000, 200_000))]
                ),
            )
    for log_id in ["x", "reload AB of AB", "20240230-00:00:00AB", "20240116-00:00:00"]:
        yield file_log_row(next(seq_numbers), jan(16), "N", file_extraction_id=log_id)
    for second, flag in zip(range(1, 500), itertools.cycle("NY")):
        processed_at = at(jan(12), 17) + timedelta(seconds=second)
        log_id = f"{processed_at:%Y%m%d-%H:%M:%S}AB"
        columns = {"file_extraction_id": log_id, "file_processed_date": processed_at}
        yield file_log_row(next(seq_numbers), jan(12), flag, **columns)


def _generate_run_log(rng: random.Random) -> Iterator[dict]:
    for seq_no, day in enumerate(rng.sample(DAYS, 220)):
        yield run_log_row(
            seq_no,
            day,
            rng.choice(["Y", "Y", "N", None]),
            data_package_id=rng.choice(["DP003", "DP003", "DP004", None]),
            db_processed_date=rng.choice([None, at(day, 16), NOW]),
        )
    yield run_log_row(900, jan(16), "N", db_extraction_id="2024-01-16STOCKALERT")
    yield run_log_row(901, jan(16), "N", db_extraction_id="20240116FX")


def _generate_rules(rng: random.Random) -> Iterator[dict]:
    listings = [(se, symbol) for se, symbols in SYMBOLS.items() for symbol in symbols]
    for rule_id in range(150):
        se, symbol = rng.choice(
            [*listings, (None, "C"), ("AB", None), *[("AB", "C")] * 12]
        )
        yield {
            "rule_id": rule_id,
            "subscriber_id": rng.choice([1, 2, None]),
            "se": se,
            "symbol": symbol,
            "rule_kind": rng.choice(["above", "below", "volume"] * 3 + ["ABOVE", None]),
            "threshold": price(rng.choice([15, 20, 25, 120, None])),
            "valid_from": rng.choice([None, rng.choice(DAYS)]),
            "valid_to": rng.choice([None, rng.choice(DAYS)]),
        }
