"""Generators for small random tables with a high proportion of edge cases.

All data is synthetic, including the malformed JSON and CSV. Low-cardinality keys and timestamps
make ties, duplicates and overlaps common, and the timestamps fall on the jobs' cutoff boundaries.
"""

import json
import math
import random
from datetime import datetime, timedelta

MANUFACTURERS = [
    "Acme",
    "Acme",
    "Acme",
    "ACME ",
    "Bolt, Inc.",
    'The "Best"\r\nCo',
    "NA",
    "工房",
    "",
    None,
]
SKUS = ["A-1", "A-1", "a1", "A11", "A2", "01A", "1", "000", "é📦", "￮", " ", "", None]
DISTRIBUTORS = [
    "North",
    "North",
    "Süd/Ost",
    "a=b%20 c+",
    "",
    "__HIVE_DEFAULT_PARTITION__",
]
CATEGORIES = ["Tools", "Tools", "TOOLS", "Büro", "", None]
TITLES = ["Saw", "saw 2", "📦", "￮", "  ", "null", None]
PRICES = [
    1.0,
    2.0,
    2.0,
    4.0,
    8.5,
    0.1 + 0.2,
    1e9,
    0.0,
    -0.0,
    -3.0,
    math.nan,
    math.inf,
    None,
]
QUANTITIES = [0, 0, 1, 5, 5, 40, -2, None]
DETAILS = [
    "{}",
    "null",
    '"plain"',
    '[1,[],{"a":null}]',
    '{"barcode":"1","package":{"units":2},"weight":1.5}',
    '{"barcode":"2","replaced_by":"A2"}',
    '{"barcode":1,"replaced_by":"A-1"}',
    '{"barcode":"","replaced_by":"a1"}',
    '{"replaced_by":"gone","weight":3.0}',
    '{"replaced_by":1,"weight":3}',
    '{"":true,"a/b~":{"é":["\\"]"]},"weight":null}',
    '{"deep":' + "[" * 10 + "7" + "]" * 10 + "}",
]
BROKEN_JSON = ['{"barcode":"1"', '{"barcode":"1"}}', "", "1,2"]

_BASE_TIMESTAMPS = [
    datetime(2023, 12, 20),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 8),
    datetime(2024, 5, 8, 12),
    datetime(2024, 5, 15, 12),
    datetime(2024, 6, 1),
    datetime(2024, 6, 29),
    datetime(2024, 7, 1),
]
TIMESTAMPS = sorted(
    t + timedelta(microseconds=offset)
    for t in _BASE_TIMESTAMPS
    for offset in (-1, 0, 0, 1)
)

HEADERS = [
    "manufacturer,sku,price,quantity",
    '"SKU","note, long",Quantity,PRICE,Manufacturer,price',
    "sku,manufacturer,price,quantity,distributor",
]
VALID_NUMBERS = [
    "1",
    "2",
    "2.0",
    " 2.5 ",
    "-2.5",
    "+.4",
    "4e0",
    "007",
    "",
    "NA",
    "N/A",
    "NaN",
    "null",
]
INVALID_NUMBERS = ["1d", "Infinity", " NA", " ", "1e999", "1,5", "\t1"]
VALID_TIMESTAMPS = [
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00Z",
    "2024-03-10T08:00:00+05:30",
    "2024-05-31T17:00:00.000001-07:00",
    "2024-06-01",
]
INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024",
    "2024-06-01T24:00:00",
    "2024-06-01\n",
    "",
    None,
    20240601,
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    product_keys = [(pick(MANUFACTURERS), pick(SKUS)) for _ in range(30)] + [
        ("Acme", "A-1")
    ] * 10

    def make_product() -> tuple:
        details = pick(DETAILS * 3 + BROKEN_JSON)
        return (
            *pick(product_keys[8:]),
            pick(CATEGORIES),
            pick(TITLES),
            details,
            pick(TIMESTAMPS),
        )

    def make_price() -> tuple:
        return (
            *pick(product_keys),
            pick(PRICES),
            pick(QUANTITIES),
            pick(DISTRIBUTORS),
            pick(TIMESTAMPS),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_history(states: list[tuple]) -> list[tuple]:
        return add_duplicates(
            [
                (
                    *state,
                    pick(TIMESTAMPS),
                    pick([pick(TIMESTAMPS)] * 3 + [None]),
                    rng.random() < 0.3,
                    pick(TIMESTAMPS),
                )
                for state in states
            ]
        )

    product_states = [make_product() for _ in range(70)]
    raw_prices = add_duplicates([make_price() for _ in range(500)])
    resent_prices = [row for row in raw_prices if row[5] in TIMESTAMPS[:8]]
    raw_prices += [(*row[:5], row[5] + timedelta(days=2)) for row in resent_prices]
    return {
        "raw_products": add_duplicates([make_product() for _ in range(150)]),
        "raw_prices": raw_prices,
        "stg_products": add_duplicates(
            [(*pick([make_product(), pick(product_states)]), None) for _ in range(60)]
        ),
        "stg_prices": add_duplicates(
            [(*make_price(), pick(TIMESTAMPS)) for _ in range(200)]
        ),
        "product_history": make_history(
            [(*pick(product_states)[:5], pick(TIMESTAMPS)) for _ in range(150)]
        ),
        "price_history": make_history([make_price() for _ in range(450)]),
        "etl_audit_log": [_make_audit_row(rng, 3 * index) for index in range(40)],
        **_make_inbox_tables(rng, product_keys),
    }


def _make_audit_row(rng: random.Random, audit_id: int) -> tuple:
    start = rng.choice(TIMESTAMPS)
    end = start + rng.choice(
        [timedelta(0), timedelta(0, 0, 1), timedelta(0, -1), timedelta(7, 0.5)]
    )
    table = rng.choice(["prices", "products_v2", "Prices"])
    status = rng.choice(["SUCCESS", "SUCCESS", "ERROR", "success"])
    message = rng.choice([None, f"failure {audit_id}"])
    return (
        audit_id,
        table,
        "MERGE",
        rng.randrange(9),
        None,
        4,
        start,
        end,
        status,
        message,
    )


def _make_inbox_tables(
    rng: random.Random, product_keys: list[tuple]
) -> dict[str, list[tuple]]:
    files, records, lines = [], [], [(99, "Acme,A-1,1,1")]
    for file_id in rng.sample(range(60), 40):
        feed_type = rng.choice(["products"] * 4 + ["prices"] * 6 + ["other"])
        inject_errors = rng.random() < 0.2
        header = rng.choice(HEADERS * 4 + ["manufacturer,sku,cost,quantity", None])
        load_ts = datetime(2024, 7, 3 + rng.randrange(9))
        distributor = rng.choice([*DISTRIBUTORS[:4], None])
        files.append(
            (
                file_id,
                rng.randrange(9),
                feed_type,
                "f",
                distributor,
                header,
                rng.random() < 0.93,
                load_ts,
            )
        )
        for _ in range(rng.choice([0, 1, 15, 15, 15, 30])):
            key = rng.choice(product_keys)
            is_malformed = inject_errors and rng.random() < 0.3
            if feed_type != "prices":
                records.append((file_id, _make_json_record(rng, key, is_malformed)))
            if feed_type != "products":
                lines.append((file_id, _make_csv_line(rng, key, header, is_malformed)))
    records += rng.choices(records, k=40)
    return {
        "feed_files": files,
        "product_records": [
            (record_id, *record) for record_id, record in enumerate(records)
        ],
        "price_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }


def _make_json_record(rng: random.Random, key: tuple, is_malformed: bool) -> str:
    record = {
        "Manufacturer": key[0],
        "SKU": rng.choice([key[1]] * 8 + [1, 1.0, True, {"b": 1, "a": [None]}]),
        "Category": rng.choice(["Tools", "Tools", None]),
        "Title": rng.choice(["Saw", "Saw", "null"]),
        "Details": json.loads(rng.choice([DETAILS[0]] * 12 + DETAILS)),
        "UpdatedOnUTC": rng.choice(
            INVALID_TIMESTAMPS if is_malformed else VALID_TIMESTAMPS
        ),
    }
    if rng.random() < 0.15:
        for name in rng.sample(sorted(record), 2):
            record[name.lower()] = record.pop(name)
    element = rng.choice([record] * 20 + [[record], None, "withdrawn", 3, {}])
    text = json.dumps(
        element, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return (
        rng.choice([text, text[:-1], f"{text} x", f"{text},{text}", ""])
        if is_malformed
        else text
    )


def _make_csv_line(
    rng: random.Random, key: tuple, header: str | None, is_malformed: bool
) -> str:
    def format_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = any(character in text for character in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    numbers = VALID_NUMBERS + INVALID_NUMBERS * is_malformed
    manufacturer, sku, price, quantity = map(
        format_field, (*key, rng.choice(numbers), rng.choice(numbers))
    )
    layouts = {
        HEADERS[1]: [sku, format_field("a\nb"), quantity, price, manufacturer, "x"],
        HEADERS[2]: [sku, manufacturer, price, quantity, "depot"],
    }
    line = ",".join(layouts.get(header, [manufacturer, sku, price, quantity]))
    if is_malformed:
        return rng.choice(
            [line, line, f"{line},", "a,b", " ", f'"x"y{line}', f'{line}"']
        )
    return "" if rng.random() < 0.05 else line
