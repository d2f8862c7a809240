"""A small edge-case catalogue with frequent nulls, duplicates, ties, extreme values and hot keys.

All data, including the malformed CSV lines, is synthetic test data.
"""

import random
from datetime import datetime, timedelta

from gessolake.sources.schemas import CATALOGUE_SCHEMAS, ID, PRICE

LONG_TEXT = 'long, "quoted" ' * 2000
DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
TIME_STRINGS = [
    *[
        "09:30:AM",
        "05:00 pm",
        "12:00:AM",
        "12:00:PM",
        "13:00:PM",
        "00:30AM",
        "11:59:PM",
    ],
    *[
        "01:00:AM",
        "13:00:AM",
        "00:10:PM",
        "9:30:AM",
        "17:00",
        "",
        "05:00:PM ",
        "10:60:AM",
    ],
    *["10:00\nAM", "02:00PM\n"],
]
PRICES = [
    "50.00",
    "100.00",
    "49.99",
    "4.99",
    "0.00",
    "-5.00",
    "999.90",
    "9999999999999999.99",
]

# The first value of each column is oversampled to create data skew.
VALUES = {
    "work_id": [*range(5, 120), -(2**63), 2**63 - 1, 0],
    "artist_id": [*range(1, 14), 0],
    "museum_id": [*range(1, 12), 0],
    "size_id": [*range(1, 8), 0],
    "name": [
        "Untitled",
        " untitled\t",
        "",
        "a,b",
        'say "hi"',
        "back\\slash",
        "🌙",
        "ｚ",
        LONG_TEXT,
    ],
    "full_name": ["Ana Bé", "ana  be\u0301", "Ana B", "Bo Lind", "Bo Lund", "", "Cy"],
    "style": ["Drift", "drift", "Drift ", "", "Haze", "Grid", "Ember", "Wire", "Éclat"],
    "city": [
        "Orm",
        "orm",
        "75001",
        "7 Quay",
        "Nan",
        "$5",
        ".",
        "",
        "1e5",
        "５７",
        "12\n",
        " 1,200 ",
    ],
    "state": ["North", "South", ""],
    "country": ["Arva", "arva", "Belm", "Cor", "Dun", "Esk", ""],
    "day": [*DAYS, *DAYS, "MONDAY", "sunday", "Mon", "Monday "],
    "open": TIME_STRINGS,
    "close": TIME_STRINGS[1:] + TIME_STRINGS[:1],
    "label": ['24" × 30"', "small", ""],
    "subject": ["Boats", "boats", "", " ", "Sea, calm", "Moon", "Mills", "🌙", "ｚ"],
    "url": [
        "https://pictures.example/none.jpg",
        "",
        *[f"img/{n}.png" for n in range(90)],
    ],
    "sale_price": PRICES,
    "regular_price": PRICES[1:] + PRICES[:1],
    "change_type": ["upsert", "upsert", "upsert", "delete", "UPSERT", "hold"],
}

FIELDS = {
    ID: ["5", "6", "300", '"301"', "-7", "007", "", "9223372036854775807"],
    PRICE: ["5", "5.5", "-0.01", '"12.34"', "", "9999999999999999.99"],
}
TEXT_FIELDS = [
    "Untitled",
    " padded ",
    '"a,b"',
    '"say ""hi"""',
    '""',
    "",
    "back\\",
    '""""',
    "🌙",
]
MALFORMED_FIELDS = [
    " 5",
    "+5",
    "5.",
    "1.234",
    "1e3",
    "５",
    "9" * 19,
    'a"b',
    '"a"b',
    '"open',
    "a,b",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def sample_value(column):
        draw = rng.random()
        if draw < 0.08:
            return None
        return VALUES[column][0] if draw < 0.4 else rng.choice(VALUES[column])

    def generate_table(name, count):
        records = [
            tuple(map(sample_value, CATALOGUE_SCHEMAS[name].names))
            for _ in range(count)
        ]
        return records + rng.choices(records, k=count // 8)

    def generate_import_line(line_id):
        name = rng.choice(
            [*CATALOGUE_SCHEMAS, "artwork", "artwork", "product_size", "notes"]
        )
        data_types = [
            field.dataType
            for field in CATALOGUE_SCHEMAS.get(name, CATALOGUE_SCHEMAS["artist"])
        ]
        fields = [
            rng.choice(
                MALFORMED_FIELDS
                if rng.random() < 0.1
                else FIELDS.get(data_type, TEXT_FIELDS)
            )
            for data_type in data_types
        ]
        text = ",".join(fields[: rng.choice([0, 1, *[9] * 20])])
        return line_id, name, f"drop/{rng.randrange(4)}.csv", rng.randrange(1, 12), text

    def generate_offer_change(change_id):
        edited_at = datetime(2025, 3, 8, 23, 59, 59) + timedelta(
            hours=rng.randrange(0, 80, 3)
        )
        delay = timedelta(hours=rng.choice([0, 24, 200]), seconds=rng.randrange(2))
        received_at = edited_at + delay
        values = map(
            sample_value,
            ["work_id", "size_id", "change_type", "sale_price", "regular_price"],
        )
        return (
            change_id,
            *values,
            edited_at if rng.random() < 0.95 else None,
            received_at,
        )

    row_counts = dict(
        artist=24, museum=24, canvas_size=12, museum_hours=200, product_size=600
    )
    changes = [
        generate_offer_change(change_id) for change_id in rng.sample(range(1000), 400)
    ]
    return {
        name: generate_table(name, row_counts.get(name, 300))
        for name in CATALOGUE_SCHEMAS
    } | {
        "import_line": [generate_import_line(line_id) for line_id in range(600)],
        "offer_change": changes + rng.choices(changes, k=60) + changes[:1] * 100,
    }
