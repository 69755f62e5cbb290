"""Generate a small extract covering the schema's edge cases. All data, including malformed lines, is synthetic."""

import datetime
import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillhouse.schema import (
    CITY_LOOKUP,
    CITY_LOOKUP_TYPES,
    ID,
    RAW_DATASETS,
    STAR_TABLES,
    build_schema,
)
from tillhouse.sources.extract import LINE_TYPES, feed_types

TABLE_TYPES = {
    **{f"base_{table.dataset}": table.raw_types for table in STAR_TABLES},
    **{f"feed_{table.dataset}": feed_types(table) for table in STAR_TABLES},
    CITY_LOOKUP: {"row_no": ID, **CITY_LOOKUP_TYPES},
    "csv_lines": LINE_TYPES,
}

NAMES = [
    None,
    "",
    " ",
    "NULL",
    " NULL ",
    "NaN\u00a0",
    "n/a",
    "Tea",
    'Mug, 12" "large"',
    '"',
    "back\\slash\\",
    "#1",
    "two\nlines",
    "return\r",
    "both\r\nends",
    "\ttab",
    "crème 🍮",
    "x" * 100 + "   ",
    "🍮" * 100,
]
GROUPS = [None, "", "Home", "home", "Home ", "North", "NA", "Ünder", "🍮", "\uffff"]
CITIES = [
    "Alton",
    "alton",
    " Alton\t",
    "Altom",
    "Alto",
    "Brook",
    "Broök\u00a0",
    "Cray",
    "Dale",
    "a",
    "b",
    " ",
    "Öre",
]
MONEY_VALUES = [
    None,
    "0.00",
    "0.01",
    "7.00",
    "8.00",
    "9.00",
    "-8.00",
    "19.99",
    "250.50",
    "99999999.99",
    "-99999999.99",
]
QUANTITIES = [None, 0, 1, 1, 1, 2, 2, 3, 3, 4, -1, 50, 70_000, 2**31 - 1, -(2**31)]
UNPARSEABLE_DATES = [
    None,
    "2023-02-29",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 noon",
    "2023",
    "23-1-1",
    "0000-1-1",
]
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
DELIVERY_DATES = [
    datetime.date(2024, 1, 8) + datetime.timedelta(days=20 * step) for step in range(4)
]

INVALID_NUMERIC_STRINGS = [
    "two",
    "1e3",
    ".5",
    "5.",
    "1 2",
    "\t1",
    "--1",
    "٣",
    " ",
    "9" * 19 + ".0",
    "9" * 45,
]
MALFORMED_LINES = ['1,"open', '1,in"side', '"1"x,2', '1, "2"', ",,,,,,,,,", '"']
FAULTS = [
    None,
    None,
    "missing",
    "blank",
    "broken_header",
    "broken_line",
    "unknown_column",
    "absent_column",
    "header_only",
    "bad_number",
    "long_text",
    "null_key",
    "repeated_key",
    "repeated_city",
    "orphan",
]


def write_extract(folder, **tables):
    """Write the given rows as a Parquet extract. Omitted tables are written empty."""
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), build_schema(types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed):
    """Generate rows for all tables. An even seed produces base tables that pass full-load validation."""
    rng = random.Random(seed)
    ids = {
        table.dataset: [*EXTREME_IDS, *range(1, size)]
        for table, size in zip(STAR_TABLES, (14, 9, 40, 400))
    }
    tables = {
        f"base_{dataset}": [
            _generate_row(rng, dataset, key, ids, faulty=seed % 2) for key in keys
        ]
        for dataset, keys in ids.items()
    }
    duplicate_sales = rng.choices(tables["base_sales"], k=30)
    tables["base_sales"] += [
        (1000 + i, *row[1:]) for i, row in enumerate(duplicate_sales)
    ]
    tables["base_calendar"].append((50, "2020-6-1", 2020, 2, 6, 1, "Monday"))
    tables["base_products"] += [
        (key, "Slow seller", "Home", None, "1.00", "2.00") for key in (50, 51)
    ]
    tables["base_sales"].append((1500, 50, 50, 1, 1, None))

    duplicate_cities = rng.choices([None, "", *CITIES], k=5) if seed % 2 else ["Z", "Z"]
    raw_cities = [None, *rng.sample(CITIES, 10), *duplicate_cities]
    tables[CITY_LOOKUP] = [
        (-row_no, raw, rng.choice([None, raw, *CITIES]))
        for row_no, raw in enumerate(raw_cities)
    ]
    tables[CITY_LOOKUP] += [
        (1, "Old", "New"),
        (2, "New", "Old"),
        (3, "Older", "Old"),
        (4, "Lost", None),
    ]
    tables |= _generate_feeds(rng, tables, ids)
    tables["csv_lines"] = _generate_partner_lines(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_row(rng, dataset, key, ids, faulty, dated=False):
    choice = rng.choice
    too_long = ["y" * 101] * 4 if faulty else []
    if dataset == "products":
        return (
            key,
            choice(NAMES + too_long),
            choice(GROUPS),
            choice(GROUPS[:4]),
            choice(MONEY_VALUES),
            choice(MONEY_VALUES),
        )
    if dataset == "stores":
        return (
            key,
            choice(NAMES),
            choice([None, "", *CITIES]),
            choice(GROUPS + too_long),
        )
    if dataset == "calendar":
        day = datetime.date(
            choice([2021, 2023, 2024, 2024]), 1, 1
        ) + datetime.timedelta(days=rng.randint(-10, 70))
        date_str = choice(
            [
                str(day),
                str(day),
                f"{day.year}-{day.month}-{day.day}",
                choice(UNPARSEABLE_DATES),
            ]
        )
        date_parts = day.year, (day.month + 2) // 3, day.month, day.day
        weekday = choice([f"{day:%A}"] * 8 + [None, "monday"] + too_long)
        return (
            key,
            date_str,
            *(choice([part] * 8 + [None, 13]) for part in date_parts),
            weekday,
        )

    def sample_foreign_key(dimension):
        null_keys = [] if dimension == "calendar" and dated and not faulty else [None]
        return choice(
            ids[dimension] + null_keys + (list(range(97, 106)) if faulty else [])
        )

    return (
        key,
        sample_foreign_key("calendar"),
        sample_foreign_key("products"),
        sample_foreign_key("stores"),
        choice(QUANTITIES),
        choice(MONEY_VALUES + MONEY_VALUES[:9] * 3),
    )


def _generate_feeds(rng, tables, ids):
    """Generate deliveries of resent, updated and new rows. The second is invalid, and the last references its IDs."""
    feeds = {f"feed_{dataset}": [] for dataset in ids}
    known_ids = {dataset: list(keys) for dataset, keys in ids.items()}
    for delivery_idx, day in enumerate(DELIVERY_DATES):
        faulty = delivery_idx == 1
        if day == DELIVERY_DATES[-1]:
            known_ids = {
                name: ids[name] + [row[2] for row in feeds[f"feed_{name}"] if row[2]]
                for name in ids
            }
        for dataset in ids:
            new_ids = range(2000, 2060) if dataset == "sales" else range(100, 106)
            for row_idx in range(60 if dataset == "sales" else 8):
                key = rng.choice(
                    [
                        *new_ids,
                        *rng.sample(ids[dataset], len(new_ids) // 2),
                        *[None] * 2 * faulty,
                    ]
                )
                generated_row = _generate_row(
                    rng, dataset, key, known_ids, faulty, dated=True
                )
                resent_row = rng.choice(
                    [row for row in tables[f"base_{dataset}"] if row[1] is not None]
                )
                row = resent_row if row_idx % 7 == 6 else generated_row
                feeds[f"feed_{dataset}"].append(
                    (delivery_idx * 2**40 + row_idx * 3 - 5, day, *row)
                )
                if not faulty:
                    known_ids[dataset].append(row[0])
    return feeds


def _generate_partner_lines(rng):
    lines = [
        ("strays", "notes.txt", "hello"),
        ("strays", "Sales.csv", "a,A,b.c"),
        ("strays", "x.csv", ""),
    ]
    for partner_idx, fault in enumerate(FAULTS):
        folder = (
            ["", "p+1 é", "a=b/c%20"][partner_idx]
            if partner_idx < 3
            else f"partner {partner_idx}"
        )
        files = _generate_partner_files(rng, fault)
        faulty_dataset = rng.choice(["sales", "products", rng.choice(list(files))])
        for dataset, records in files.items():
            csv_lines = _to_csv_lines(
                rng,
                RAW_DATASETS[dataset],
                records,
                fault if dataset == faulty_dataset else None,
            )
            lines += [(folder, f"{dataset}.csv", line) for line in csv_lines]
    numeric_lines = [
        "salesid,dateid,qtysold,revenue",
        "salesid,dateid,qtysold,revenue",
        " ",
        *MALFORMED_LINES,
    ]
    edge_cases = [
        "2147483647.49",
        "2147483647.5",
        "-2147483648.5",
        "99999999.994",
        "99999999.995",
        "-0.5",
        "+007.",
        "NA",
    ]
    edge_cases += [
        "9223372036854775807.9",
        "-9223372036854775808.4",
        "0" * 50 + "1.4" + "9" * 50,
        '" 2.675 "',
        '"null"',
    ]
    numeric_lines += [
        ",".join([text] * 4) for text in INVALID_NUMERIC_STRINGS + edge_cases
    ]
    lines += [("numerals", "sales.csv", line) for line in numeric_lines]
    return [(7 * position - 20, *line) for position, line in enumerate(lines)]


def _generate_partner_files(rng, fault):
    choice = rng.choice
    names = [name for name in NAMES if name and "\n" not in name]
    prices = ["2.675", " 3 ", "-0.005", ""]
    quantities = ["2.5", "-1", ""]
    product_ids = [str(key) for key in rng.sample(range(1, 9), 4)]
    return {
        "products": [
            [key, choice(names), "Home", "NULL", choice(prices), "+8"]
            for key in product_ids
        ],
        "stores": [
            ["1", choice(names), "ALTN", "North"],
            ["1.5", "S2", "", "N/A"],
            ["3", "S3", "z" * 60, "South"],
        ],
        "calendar": [
            ["10", "2024-1-6", "2024", "1", "1", "6", "Saturday"],
            ["10.5", "soon", "", "", "", "", ""],
        ],
        CITY_LOOKUP: [
            ["ALTN", "Alton"],
            ["", "Nowhere"],
            ["unused", "z" * 60],
            ["unused", "z"],
        ]
        + [["NA", "Elsewhere"]] * (fault == "repeated_city"),
        "sales": [
            [
                str(key),
                choice(["10.9", "11", ""]),
                choice([*product_ids, "nan"]),
                choice("123"),
                choice(quantities),
                "1.005",
            ]
            for key in range(8)
        ]
        + [["9", "10", "77", "1", "1", "1"]] * (fault == "orphan"),
    }


def _to_csv_lines(rng, columns, records, fault):
    if fault in ("missing", "blank"):
        return [""] * 2 * (fault == "blank")
    first, last = records[0], records[-1]
    invalid_keys = {
        "bad_number": rng.choice(INVALID_NUMERIC_STRINGS),
        "null_key": "None",
        "repeated_key": first[0],
    }
    last[0] = invalid_keys.get(fault, last[0])
    if fault == "long_text":
        first[1] = "y" * 101
    column_indices = rng.sample(
        range(len(columns)), len(columns) - (fault == "absent_column")
    )

    def format_field(field):
        should_quote = set(field) & set('",') or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    def format_line(fields):
        return ",".join(map(format_field, fields))

    header = [
        rng.choice([str.upper, str.title, str])(columns[i]) for i in column_indices
    ]
    header_suffix = {"unknown_column": ", shelf", "broken_header": ',"x'}.get(
        fault, rng.choice(["", "," + header[0]])
    )
    data_lines = [
        format_line([record[i] for i in column_indices]).rstrip(",")
        for record in records
        if fault != "header_only"
    ]
    return [
        "",
        format_line(header) + header_suffix,
        *data_lines,
        "",
        *[rng.choice(MALFORMED_LINES)] * (fault == "broken_line"),
    ]
