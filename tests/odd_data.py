"""Small data sets that are made up for the tests, and as awkward as the schemas allow.

All ids, sessions and texts here are invented, and the broken CSV lines are broken on purpose.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.dataset import MONTHLY_TABLES, TABLE_SCHEMAS

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
EVENT_HEADER = "event_time,event_type,product_id,price,user_id,user_session"
ITEM_HEADER = "product_id,category_id,category_code,brand"

_EVENT_TYPES = (
    ["view"] * 5
    + ["cart"] * 3
    + ["purchase"] * 5
    + ["remove_from_cart", "View", "cart ", "", "é" * 1200, None]
)
_PRODUCTS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 10, 0, -5, 2**63 - 1, -(2**63), None]
_PRICES = [
    *map(Decimal, ["9.99", "9.99", "9.99", "0.00", "-3.50", "99999999.99"]),
    None,
]
_USERS = [1, 1, 1, 2, 3, 4, 5, 6, 0, -1, 2**63 - 1, -(2**63), None]
_GAPS = [
    0,
    0,
    0,
    0.000001,
    0.5,
    1,
    1,
    1.000001,
    1.9,
    2,
    5,
    60,
    60.000001,
    1800,
    1800.000001,
]
_DELAYS = [
    0,
    2,
    2,
    30,
    3600,
    3600.000001,
    86_400,
    86_400.000001,
    400_000,
    -0.000001,
    -3_000_000,
]
_EXTREME_DATES = [(1000, 1, 1), (1970, 1, 1), (9999, 1, 1)]
_BOUNDARY_DATES = [
    *_EXTREME_DATES,
    (2022, 10, 3),
    (2022, 11, 1),
    (2022, 12, 1),
    (2023, 1, 1),
    (2023, 1, 30),
    (2023, 2, 1),
]
_CATEGORIES = [2**53 + 1, 2**53 + 2, -1, None]
_CODES = ["a", "a.b", "a.b.c", "A.b", "", ".", "a..b.", ".".join("x" * 120), None]
_BRANDS = ["acme", "Acme", "acme ", "", "￮", "\U0001f600", "b" * 3000, None]

_TIMESTAMP_STRINGS = [
    "2022-11-30 23:59:59 UTC",
    "2022-11-30T23:59:59.5Z",
    "2022-12-01 02:00:00+02:00",
    "2022-11-30 10:00:01.000001-14:00",
    "2022-12-01 00:00:00",
    '"2022-12-31 23:59:59.999999"',
    "",
    "NaN",
]
_VALID_FIELD_VALUES = {
    "event_time": _TIMESTAMP_STRINGS,
    "event_type": ["view"] * 6
    + [" view", '"a ""b"", c"', '""', '"NULL"', "back\\slash", "car\rriage", "\x00"],
    "product_id": ["1"] * 6 + ["1.0", "002", "-5", "2147483647", "N/A"],
    "price": ["9.99"] * 6 + ["9.985", "9.9949", "-3.495", "-0.001", "99999999.994", ""],
    "user_id": ["1"] * 6
    + ["1.000", "9223372036854775807", "-9223372036854775808", "<NA>"],
    "user_session": [
        UUID,
        UUID.upper(),
        UUID.replace("-", ""),
        f"{{{UUID}}}",
        f'"{UUID}"',
        "null",
    ],
    "category_id": ["9007199254740993", "9007199254740994.0", ""],
    "category_code": ["a.b", "a", "None"],
    "brand": ["acme", '"acme, ""the"" brand"', " ", "小型", ""],
    "description": [
        "plain",
        '"two\nlines"',
        '"\n\n1,2,a,b,c\n"',
        '"a ""b""\n"""',
        "",
        '"' + "long\n" * 300 + '"',
    ],
    "count": ["1", "-2", "9223372036854775807", ""],
    "too big": ["1", "9223372036854775808"],
    "a.b": ["1", "0.5"],
    "Price": ["TRUE", "false", "NA"],
    "status": ["1", "true"],
    "": [""],
}
_INVALID_FIELD_VALUES = {
    "event_time": [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01",
        "2023-01-01 00:00:00+14:01",
        " NA",
    ],
    "event_type": ['"open', 'in"side', '"closed"early', "one,more"],
    "product_id": ["2147483648", "1.5", "+1", "1e3", " 1", "1.", "١"],
    "price": ["99999999.995", "1e2", ".5", '"1,5"', "Infinity"],
    "user_id": ["9223372036854775808", "guest"],
    "user_session": [UUID[:-1], f"{{{UUID}", UUID.replace("-", "", 1), f"{UUID}\r"],
    "category_id": ["x"],
    "brand": ["one,more", 'a"b"c'],
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as a Parquet dataset. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {name: [] for name in TABLE_SCHEMAS}
    for event in generate_edge_case_events(rng, chains=400):
        table = rng.choice([*MONTHLY_TABLES, "event_arrivals", "event_arrivals"])
        if table == "event_arrivals":
            event += (
                (event[0] or datetime(2023, 2, 20, tzinfo=UTC))
                + timedelta(seconds=rng.choice(_DELAYS)),
            )
        tables[table].append(event)

    def generate_item(product_ids: list) -> tuple:
        return tuple(map(rng.choice, (product_ids, _CATEGORIES, _CODES, _BRANDS)))

    tables["item_catalog"] = [
        generate_item(_PRODUCTS[:-8] + _PRODUCTS[-6:]) for _ in range(20)
    ] * 2 + [(8, None, None, None)]
    item_versions = (
        [generate_item(_PRODUCTS) for _ in range(25)]
        + tables["item_catalog"][:6]
        + [(9, None, None, None)]
    )
    tables["item_updates"] = [
        (*rng.choice(item_versions), _random_time_near_midnight(rng))
        for _ in range(150)
    ]
    tables["landing_files"], tables["landing_lines"] = _generate_landing_data(rng)
    return tables


def generate_edge_case_events(rng: random.Random, chains: int) -> list[tuple]:
    """Generate chains of duplicate events with time gaps at and around each threshold, in random order."""
    events = []
    for _ in range(chains):
        user_id = rng.choice(_USERS)
        event_time = _random_time_near_midnight(rng)
        long_session = UUID if user_id == 1 else f"s{user_id}"
        shared_session = "" if user_id in (2, 3) else "x" * 40
        session = rng.choice(
            [long_session, shared_session, f"{user_id} in {event_time.year}", None]
        )
        key = (
            rng.choice(_EVENT_TYPES),
            rng.choice(_PRODUCTS),
            rng.choice(_PRICES),
            user_id,
            session,
        )
        if rng.random() < 0.15:
            key = ("view", 1, Decimal("9.99"), 1, UUID)
        for _ in range(rng.choice([1, 1, 2, 3, 9])):
            events.append((event_time if rng.random() < 0.9 else None, *key))
            event_time += timedelta(seconds=rng.choice(_GAPS))
    rng.shuffle(events)
    return events


def _random_time_near_midnight(rng: random.Random) -> datetime:
    return datetime(*rng.choice(_BOUNDARY_DATES), tzinfo=UTC) + timedelta(
        seconds=rng.choice([-1800, -3, -1, -0.5, 0, 1])
    )


def _generate_landing_data(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_lines(header: str, count: int, invalid_rate: float = 0.0) -> list[str]:
        columns = header.replace('"', "").split(",")
        records = [
            ",".join(
                rng.choice(
                    _INVALID_FIELD_VALUES[name]
                    if name in _INVALID_FIELD_VALUES and rng.random() < invalid_rate
                    else _VALID_FIELD_VALUES[name]
                )
                for name in columns
            )
            for _ in range(count)
        ]
        return "\n".join([header, *records[:2], "", *records[2:]]).split("\n")

    files = {
        "customer/data_2022_oct.csv": [*generate_lines(EVENT_HEADER, 60), ""],
        "customer/data_2022_nov.csv": generate_lines(
            '"event_time","event_type",product_id,price,user_id', 40
        ),
        "customer/data_2022_dec.csv": generate_lines(
            "user_session,user_id,price,product_id,event_type,event_time,count", 60
        ),
        "customer/data_2023_jan.csv": [EVENT_HEADER],
        "customer/broken.csv": [
            *generate_lines(EVENT_HEADER, 250, 0.15),
            EVENT_HEADER,
            " ",
            ",,,,,",
            ",,,,",
            '"' * 50_001,
        ],
        "customer/Odd name [1] 100%.v2.csv": generate_lines(
            "user_id,price,count,too big,a.b,Price,status,,price", 40, 0.1
        ),
        "customer/UPPER.CSV": generate_lines(EVENT_HEADER, 3),
        "customer/notes.txt": ["not,a,table", "at all"],
        "customer/old/data_2022_sep.csv": generate_lines(EVENT_HEADER, 3),
        "customer/folder.csv/inner.csv": generate_lines(EVENT_HEADER, 3),
        "item/item.csv": generate_lines(ITEM_HEADER, 20),
        "item/item_details.csv": [
            *generate_lines(f"{ITEM_HEADER},description", 30, 0.08),
            '7,1,a,b,"never',
            "8,1,a,b,closed",
        ],
    }
    # Line IDs increase within a file, but have gaps, start negative and are interleaved across files.
    unlisted_files = {"customer/unlisted.csv": generate_lines(EVENT_HEADER, 3)}
    rows = [
        (100 * (line_index - 5) + file_index, path, line)
        for file_index, (path, lines) in enumerate((files | unlisted_files).items())
        for line_index, line in enumerate(lines[1:])
    ]
    rng.shuffle(rows)
    return [(path, lines[0]) for path, lines in files.items()], rows
