"""Generate a snapshot from small pools of edge-case values. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from ledgerlake.schema import HEADERS, RAW_COLUMNS
from tests.support import make_export_csv, write_snapshot

ACCOUNTS = ["ISK 1"] * 8 + ["KF 2", "kf 2", "Depå 3", "Unknown", "", "😀", None]
ISINS = ["US0378331005"] * 8 + [
    "ZZ0000000001",
    "ZZ0000000002",
    "AU0000XVGZA3",
    "us0378331005",
    "SHORT",
    "ZZ0000000003",
    "",
    None,
]
NAMES = [
    "BULL OLJA X5 NRV",
    "Bull  Olja x5 NRV ",
    "BEAR OLJA X10 VQX",
    "BEAR OLJA X1O VQX",
    "BULL",
    "NRV",
    "BULL NRV",
    "X5",
    "BULL X5 X6 TLK",
    "BULL GULD X2 TLK",
    "Åbyö Gruv",
    "Åbyö Gruv",
    "Åbyö Gru",
    "Åbyö Gruv😀",
    "Abyö Gruv",
    "50% a_b\\c",
    "BULL GULD\nX2 NRV\n",
    "BULL BULL NRV NRV",
    "X",
    " ",
    "",
    None,
]
TYPES = (
    ["Köp"] * 8
    + ["Sälj"] * 8
    + ["Utdelning", "Utdelning", "Insättning", "Uttag", "Ränta", "KÖP", "Köp ", None]
)
CURRENCIES = ["SEK"] * 8 + ["USD", "USD", "EUR", "usd", "Unknown", None]
FILES = [
    "a.csv",
    "A.csv",
    "a.csv ",
    "å.csv",
    "b [1].csv",
    "😀.csv",
    "～.csv",
    "loaded.csv",
]
NUMBERS = [
    "1",
    "-7",
    "100.0",
    "5,00",
    "1,5",
    "0,005",
    "-0,005",
    "−1 234,565",
    "1 000",
    " 12 ",
    "007",
    "-0",
    "999999,99994",
    "999999,99995",
    "99999999,994",
    "99999999.995",
    "2147483647",
    "2147483648",
    "-2147483648",
    "1" * 60,
    "0." + "4" * 60,
    "0" * 60 + "1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "1.234,50",
    "12 kr",
    "-",
    "--1",
    " ",
    "١٢",
    "1\n",
    "\t1",
    "",
    " ",
]
DATES = [
    "2024-02-29",
    " 2024-03-01 ",
    "2023-02-29",
    "2024-2-3",
    "2024-13-01",
    "0000-01-01",
    "2024-02-29T",
    "2024-02-29\n",
    "29/02/2024",
    "",
    None,
]

RECORD = "2024-03-01;ISK 1;Köp;BULL OLJA X5 NRV;10;1,5;-16;SEK;1;;SEK;US0378331005;"
SALE = "2024-04-02;ISK 1;Sälj;Ny Aktie;-10;2.5;24;SEK;1;1.5;SEK;ZZ0000000009;8"

EXPORTS = {
    "plain.csv": make_export_csv(RECORD, RECORD, SALE),
    "bom and crlf.csv": b"\xef\xbb\xbf\r\n"
    + make_export_csv(RECORD, "", SALE).replace(b"\n", b"\r\n"),
    "no final line end.csv": make_export_csv(RECORD).rstrip(),
    "reversed.csv": make_export_csv(
        ";".join(reversed(SALE.split(";"))), headers=HEADERS[::-1]
    ),
    "extra and twice.csv": make_export_csv(
        f"x;{RECORD};other", headers=["Marknad", *HEADERS, "Konto"]
    ),
    "lacks a column.csv": make_export_csv(RECORD[:-1], headers=HEADERS[:-1]),
    "misspelt.csv": make_export_csv(
        RECORD, headers=["datum", " Konto", *HEADERS[2:], ""]
    ),
    "quoted header.csv": make_export_csv(
        RECORD, headers=[f'"{header}"' for header in HEADERS]
    ),
    "quotes.csv": make_export_csv(
        '"2024-03-01";"a;b";"say ""hi""";"two\r\n\nlines";5" disk;"x"y"z;"NA";"";" "',
        '""',
        '"""";;',
        " ",
    ),
    "marks.csv": make_export_csv(
        "NA;N/A;null;None; NA;na;#N/A N/A;-1.#IND;<NA>;nan;NULL;-NaN;n/a"
    ),
    "ragged.csv": make_export_csv(
        "2024-03-01;ISK 1", ";;;", RECORD + ';;;"";', ";" * 40
    ),
    "long field.csv": make_export_csv(
        '2024-03-01;ISK 1;Köp;"' + 'ab""\n;' * 30_000 + '"'
    ),
    "surplus.csv": make_export_csv(RECORD, RECORD + ";;;;;x"),
    "surplus mark.csv": make_export_csv(RECORD + ";NA"),
    "open quote.csv": make_export_csv(
        RECORD + ";x", '2024-03-01;"never closed""', RECORD
    ),
    "open header.csv": b'"Datum;Konto\n1;2\n',
    "latin-1.csv": make_export_csv(RECORD).decode().encode("latin-1"),
    "cut in a letter.csv": make_export_csv(RECORD) + "ö".encode()[:1],
    "surrogate.csv": make_export_csv(RECORD) + b"\xed\xa0\x80",
    "header only.csv": make_export_csv(),
    "zero.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\n\r\n",
    "two marks.csv": b"\xef\xbb\xbf" * 2 + make_export_csv(RECORD),
    "_under.csv": make_export_csv(RECORD),
    ".hidden.csv": make_export_csv(SALE),
    "50% a+b [1] {x} *?:#.csv": make_export_csv(RECORD),
    "😀2.csv": make_export_csv(RECORD),
    "～2.csv": make_export_csv(SALE),
    "loaded.csv": make_export_csv(SALE, SALE, RECORD),
    "a.csv": make_export_csv(),
    "A.csv": b"\xff",
    "å.csv": make_export_csv(RECORD),
    "upper.CSV": make_export_csv(RECORD),
    "notes.txt": b"\xff",
    "plain.csv.tmp": make_export_csv(RECORD),
}

RULES = [
    (10, "asset", "% OLJA %", "OLJA"),
    (10, "asset", "% OLJA %", "COPY"),
    (None, "asset", "%", "ANY"),
    (5, "asset", "%GULD%", None),
    (1, "asset", None, "NONE"),
    (1, "asset", "bull%", "LOWER"),
    (2, "asset", "50% A_B\\C", "SLASH"),
    (2, "direction", "BULL%", "BULL"),
    (1, "direction", "BULL_GULD%", "ONE"),
    (3, "direction", "", "EMPTY"),
    (3, "direction", "_", "SINGLE"),
    (1, "issuer", "%NRV", "NRV"),
    (1, "issuer", "%GRUV_", "EMOJI"),
    (1, "issuer", "B.LL%", "DOT"),
    (1, "issuer", "% %", "SPACE"),
    (1, None, "%A%", "X"),
    (2, None, "%", "Y"),
    (1, "sector", "%X_ %", "Z"),
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near a job cutoff date, or in or around the daylight saving time gap."""
    base = rng.choice(
        [
            datetime(2024, 3, 31, 2, 15),
            datetime(2025, 1, 1),
            datetime(2025, 10, 1),
            datetime(2026, 3, 1),
        ]
    )
    return base + timedelta(minutes=rng.choice([-90, -30, 0, 0, 30, 61, 1440 * 3]))


def _random_decimal(rng: random.Random, *values: str) -> Decimal | None:
    return rng.choice([None, *map(Decimal, values)])


def _generate_staging_rows(rng: random.Random) -> list[dict]:
    dates = [
        date(2023, 12, 25) + timedelta(days)
        for days in (0, 0, 0, 1, 6, 7, 29, 30, 31, 66, 98, 130, 365, 371, 372, 431, 800)
    ]
    rows = []
    for transaction_id in rng.sample(range(1, 5000), 900):
        transaction = {
            "transaction_date": rng.choice([*dates, None]),
            "account": rng.choice(ACCOUNTS),
            "transaction_type": rng.choice(TYPES),
            "instrument_name": rng.choice(NAMES),
            "quantity": rng.choice(
                [1, 1, 1, 2, -1, -2, 3, 0, None] * 9 + [-(2**31), 2**31 - 1]
            ),
            "price": _random_decimal(
                rng,
                "10",
                "10",
                "10.0001",
                "50",
                "50.0001",
                "2",
                "0",
                "-3",
                "999999.9999",
            ),
            "amount": _random_decimal(
                rng, "-10", "10", "-20.01", "25.55", "0", "99999999.99", "-99999999.99"
            ),
            "transaction_currency": rng.choice(CURRENCIES),
            "fee": _random_decimal(rng, "0", "0.01", "19", "-1"),
            "instrument_currency": rng.choice(CURRENCIES),
            "isin": rng.choice(ISINS),
            "result": _random_decimal(rng, "0", "5", "5", "-5", "-5", "0.01"),
        }
        if rng.random() < 0.25 and rows:
            transaction = (
                {
                    column: rng.choice([rows[0], rows[0], rows[-1]])[column]
                    for column in transaction
                }
                if rng.random() < 0.2
                else rows[0]
            )
        source_file = (
            rng.choice(FILES)
            if rng.random() < 0.3
            else f"{transaction['transaction_date']}.csv"
        )
        if transaction["account"] in ("KF 2", "Depå 3"):
            source_file = f"{transaction['transaction_date']}{rng.choice('ab')}.csv"
        rows.append(
            transaction
            | {
                "stg_transaction_id": transaction_id,
                "bronze_raw_id": rng.randrange(700),
                "source_file": source_file,
                "loaded_at": _random_timestamp(rng),
            }
        )
    return rows


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    edge_cases = dict.fromkeys(
        ("antal", "kurs", "belopp", "courtage", "valutakurs", "resultat"), NUMBERS
    ) | {
        "datum": DATES,
        "konto": ["😀" * 50, "😀" * 51, " " + "x" * 50 + " ", "  ", None],
        "typ_av_transaktion": [" Sälj ", "Utdelning", "x" * 51, None],
        "vardepapper_beskrivning": [*NAMES, "x" * 5000],
        "transaktionsvaluta": [" sek ", "SEKK", "usd", "", None],
        "instrumentvaluta": ["eur", "US", "USD\n", None],
        "isin": [*ISINS, "ZZ00000000011", " zz0000000007 "],
    }
    rows = []
    for raw_id in rng.sample(range(300, 1500), 700):
        fields = dict(zip(RAW_COLUMNS, rng.choice([RECORD, SALE]).split(";")))
        if rng.random() < 0.7:
            fields |= {
                "instrumentvaluta": "USD",
                "valutakurs": rng.choice(
                    ["10,5", "10.0000005", "9", "11,25", *NUMBERS[:16]]
                ),
            }
            fields |= {
                column: rng.choice(edge_cases[column])
                for column in rng.sample(RAW_COLUMNS, rng.choice([0, 1, 1, 2]))
            }
        source_file = rng.choice([*FILES * 4, None, "n" * 255, "n" * 256])
        loaded_at = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, 499, 500, 999_500])
        )
        rows.append(
            fields
            | {"raw_id": raw_id, "source_file": source_file, "loaded_at": loaded_at}
        )
    duplicates = [
        row
        | {
            "raw_id": 2000 + 10 * copy_index + row_index,
            "source_file": f"copy {copy_index}.csv",
        }
        for copy_index in range(3)
        for row_index, row in enumerate(rows[: 4 + copy_index // 2])
    ]
    return rows + duplicates


def write_edge_case_snapshot(folder: Path) -> str:
    rng = random.Random(7)
    instruments = [
        (9, "US0378331005", "BEAR GULD X2 TLK"),
        (4, "US0378331005", "BULL OLJA X5 NRV"),
        (5, "ZZ0000000001", "bear olja x10 vqx"),
        (6, "ZZ0000000002", None),
        (7, "ZZ0000000002", "Åbyö Gruv"),
        (12, None, "Åbyö Gruv"),
        (13, "SHORT", "BEAR OLJA"),
        (14, "NEVER", "Åbyö  gruv"),
        (20, "", " "),
    ]
    return write_snapshot(
        folder,
        export_files=[
            {
                "file_name": name,
                "arrived_at": datetime(2026, 4, 1) + timedelta(days=index),
                "content": content,
            }
            for index, (name, content) in enumerate(EXPORTS.items())
        ],
        bronze_transactions=_generate_bronze_rows(rng),
        stg_transactions=_generate_staging_rows(rng),
        dim_instrument=[
            {
                "instrument_id": instrument_id,
                "isin": isin,
                "instrument_name": name,
                "instrument_currency": rng.choice(CURRENCIES),
            }
            for instrument_id, isin, name in instruments
        ],
        instrument_rules=[
            dict(
                zip(
                    (
                        "rule_id",
                        "rule_priority",
                        "target_attribute",
                        "name_pattern",
                        "assigned_value",
                    ),
                    (index, *rule),
                )
            )
            for index, rule in enumerate(RULES)
        ],
        instrument_labels=[
            {
                "label_id": index,
                "instrument_name": name,
                "asset_class": rng.choice(["equity", "commodity", None]),
            }
            for index, name in enumerate(NAMES * 2)
        ],
        market_prices=[
            {
                "price_id": index,
                "isin": transaction["isin"],
                "price_date": transaction["transaction_date"],
                "close_sek": _random_decimal(
                    rng, "0", "-1", "1.5", "2.0001", "17", "999999.9999"
                ),
            }
            for index, transaction in enumerate(_generate_staging_rows(rng)[:150])
        ],
    )
