"""Generate small tables dense with data quality issues, so that ties, missing values and conflicts are common.

All data is synthetic, and much of it is intentionally malformed. The keys are skewed: one id accounts for a third
of the rows.
"""

import random
from datetime import datetime, timedelta

from tallyhouse.schema import (
    COUNT_COLUMNS,
    CSV_HEADERS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
)
from tests.support.tables import to_csv_text, parse_utc_timestamp, make_file_record

BLANKS = [None, ""]
EDGE_CASE_IDS = [
    *BLANKS,
    " ",
    "0000000000",
    "00 0",
    "7",
    "007",
    "7 ",
    " 07",
    "0 7",
    "a",
    "A",
    "0A",
]
LABELS = {
    "country": ["US", "CA", "NA", "N/A", " "],
    "product_code": ["A1", "B1", "b1", "ALL"],
    "product_name": [
        'Kit 5"',
        "Care; Home",
        "Café \U0001f600",
        "Café ～",
        "Two\nlines",
    ],
    "source": ["call", "Call", "straße", "звонок", "web ", "all"],
    "campaign_name": ["Spring", "back\\slash", "null", "x" * 3000],
}
AGENTS = [
    *BLANKS,
    "N/A",
    "null",
    " ",
    "Ann",
    "ann",
    " Ann ",
    "Anna",
    "Hanna",
    "Ann, Bob",
    "Bob",
    "Bob  Lee",
    "bob lee",
    "Відділ",
    "відділ",
    "Віділ",
    'Cy "the closer"',
    "Dee\r\nDesk",
    "#1",
    "\U0001f600",
    "～",
    "Eve\\",
    "nAn",
]
EDGE_CASE_AMOUNTS = [
    "$1,234.50",
    "1 000",
    "-$5",
    "12,50",
    "-7,25",
    "$",
    " ",
    "1e3",
    "1E-2",
    ".5",
    "5.",
    "+30",
    "0.00005",
    "-0.00005",
    "0.0001",
    "\t59",
    "1\t049",
    "2\n99",
    "1\xa0049",
    "(25)",
    "NaN",
    "49 USD",
    "1.0.0",
    "99999999999999.9999",
    "99999999999999.99995",
    "10022197470",
    "9999999999",
    "٣",
]
EDGE_CASE_COUNTS = [
    " 3 ",
    "+3",
    "03",
    "-1",
    "3.0",
    "1,000",
    " ",
    "two",
    "120",
    "121",
    "2147483647",
    "2147483648",
    "\t4\n",
]
FLAGS = [
    *BLANKS,
    "no",
    "No",
    "0",
    "F",
    "false",
    "n",
    "no",
    "no",
    "no",
    "YES",
    "t",
    "1",
    " yes",
    "on",
    "да",
]
EDGE_CASE_DATES = [
    " ",
    "soon",
    "0000-00-00",
    "0000-01-01",
    "31.02.2022",
    "2022-01-26 24:00",
    "2022-01-26 23:59:60",
    "13/1/2022",
    "1/26/2022 0:11 AM",
    "1/26/2022 13:11 PM",
    "1/26/2022 8:11 pm",
    "1.2.2022",
    "2022-01-26T20:11:00",
    "2022-01-26 20:11:00.5",
    "2022-01-26 20:11+0200",
    "2022-01-26 20:11+16",
    "2022-01-26 20:11-15:59",
    "2022-03-27 03:30",
    "2022-10-30 03:30",
    "2022-03-13 02:30",
    "2022-01-31T23:30Z",
    "2022-01-26\n",
    "\t2022-01-26",
    "июнь 1, 2022, 20:11",
    "мартобря 8, 2022",
    "январ 8, 2022",
    "Май 3, 2022",
    "31.12.2031",
    "2019-11-30",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    " %Y-%m-%d \t%H:%M:%S ",
    "%Y-%m-%dT%H:%MZ",
    "%Y-%m-%dT%H:%M:%S-05:00",
    "%Y-%m-%d %H:%M+00",
    "%m/%d/%Y",
    "%m/%d/%Y %I:%M %p",
    "%m/%d/%Y %I:%M:%S%p",
    "%d.%m.%Y",
    "%d.%m.%Y %H:%M",
    "{month} %d, %Y, %I:%M %p",
]
MONTHS = {1: "январь", 2: "Февраля", 3: "марта", 5: "МАЙ", 8: "августа", 12: "декабрь"}


def tables(seed: int, num_rows: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "sales_export": _generate_raw_rows(rng, num_rows, ids=num_rows // 3),
        "export_updates": _generate_updates(rng, ids=num_rows // 2),
        "export_files": _generate_files(rng),
        "accepted_labels": [
            {"column_name": column, "accepted_label": label}
            for column, label in [
                ("source", "CALL"),
                ("source", "CALL"),
                ("country", "ZZ"),
                ("has_refund", "x"),
            ]
        ],
    }


def _generate_date(rng: random.Random) -> str | None:
    if rng.random() < 0.45:
        return rng.choice(rng.choice([BLANKS, BLANKS, EDGE_CASE_DATES]))
    month = rng.choice(list(MONTHS))
    day = datetime(
        rng.choice([2022, 2022, 2023]), month, rng.choice([1, 1, 2, 8, 15, 28])
    )
    timestamp = day + timedelta(
        hours=rng.choice([0, 1, 12, 23]), seconds=rng.choice([0, 30, 1800])
    )
    return timestamp.strftime(rng.choice(DATE_FORMATS)).format(month=MONTHS[month])


def _generate_raw_row(rng: random.Random, ids: int) -> dict:
    id_draw = rng.random()
    row = {
        "reference_id": (
            "HOT"
            if id_draw < 1 / 3
            else (
                rng.choice(EDGE_CASE_IDS)
                if id_draw < 0.42
                else f"R{rng.randrange(ids)}"
            )
        )
    }
    row |= {
        name: rng.choice([*values, *values, *BLANKS]) for name, values in LABELS.items()
    }
    row |= {name: _generate_date(rng) for name in DATE_COLUMNS}
    row |= {name: rng.choice(FLAGS) for name in FLAG_COLUMNS}
    typical_counts = ["0", "1", "3", "7"]
    typical_amounts = ["0", "1", "10", "25", "50", "100", "100", "0.1", "33.34"]
    row |= {
        name: rng.choice(
            rng.choices([typical_counts, BLANKS, EDGE_CASE_COUNTS], [6, 2, 2])[0]
        )
        for name in COUNT_COLUMNS
    }
    row |= {
        name: rng.choice(
            rng.choices([typical_amounts, BLANKS, EDGE_CASE_AMOUNTS], [6, 3, 1])[0]
        )
        for name in MONEY_COLUMNS
    }
    return row | {"sales_agent_name": rng.choice(AGENTS)}


def _generate_raw_rows(rng: random.Random, num_rows: int, ids: int) -> list[dict]:
    rows = [_generate_raw_row(rng, ids) for _ in range(num_rows)]
    duplicates = rng.choices(rows, k=num_rows // 10)
    rekeyed_duplicates = [
        row | {"reference_id": rng.choice([*BLANKS, "R1"])}
        for row in duplicates + duplicates[::2]
    ]
    return rows + duplicates + rekeyed_duplicates


def _generate_updates(rng: random.Random, ids: int) -> list[dict]:
    deliveries = []
    for delivery_id in range(-2, 40):
        sent_at = parse_utc_timestamp("2023-01-31 22:00") + timedelta(
            hours=rng.choice([0, 1, 2, 168]) + 168 * rng.randrange(9)
        )
        lines = zip(
            rng.sample(range(-1, 20), 14),
            _generate_raw_rows(rng, rng.randrange(1, 13), ids),
        )
        deliveries.append(
            [
                {
                    "delivery_id": delivery_id,
                    "line_no": line_no,
                    "sent_at": sent_at,
                    **row,
                }
                for line_no, row in lines
            ]
        )
    deliveries += rng.choices(deliveries, k=10)
    rng.shuffle(deliveries)
    null_id_rows = [
        {
            "delivery_id": 99,
            "line_no": 0,
            "sent_at": parse_utc_timestamp("2023-07-01"),
            "reference_id": None,
        }
    ]
    return [line for delivery in deliveries for line in delivery] + null_id_rows


def _generate_files(rng: random.Random) -> list[dict]:
    headers = list(CSV_HEADERS)

    def generate_csv(**csv_options) -> str:
        return to_csv_text(_generate_raw_rows(rng, 20, ids=40), **csv_options)

    duplicate_content = generate_csv().encode()
    contents = [
        duplicate_content,
        duplicate_content,
        generate_csv(line_end="\r\n").encode("utf-8-sig"),
        generate_csv(headers=rng.sample(headers, len(headers)))
        .removesuffix("\n")
        .encode(),
        f"\n\r\n{generate_csv()}\n\n".encode(),
        to_csv_text([]).encode(),
        b"",
        "\n".encode("utf-8-sig"),
        generate_csv(delimiter=",").encode(),
        generate_csv(delimiter=",").encode("cp1251", "replace"),
        generate_csv().encode("utf-16"),
        generate_csv(headers=headers[1:]).encode(),
        generate_csv(headers=[headers[1], *headers[1:]]).encode(),
        f"{generate_csv()}short;record\n".encode(),
        f"{generate_csv()}{';' * 21}\n \n".encode(),
        b"",
        duplicate_content,
    ]
    return [
        make_file_record(file_id, content)
        for file_id, content in zip(rng.sample(range(100), len(contents)), contents)
    ]
