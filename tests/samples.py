"""Small synthetic feeds shared across tests."""

import json
from datetime import datetime

T1, T2, T3 = (datetime(2024, month, 1) for month in (2, 3, 4))

PRODUCT_FEED = """[
  {"Manufacturer": "Acme", "SKU": "A-1", "Category": "Tools", "Title": "Hammer",
   "Details": {"weight": 1.5, "colors": ["red"]}, "UpdatedOnUTC": "2024-01-01T00:00:00Z"},
  {"Manufacturer": "Acme", "SKU": "A-1", "Category": "Tools", "Title": "Claw hammer",
   "Details": [1, 2], "UpdatedOnUTC": "2024-01-02T00:00:00Z"},
  {"Manufacturer": "Acme", "SKU": 1002, "Category": "Tools", "Title": "Saw",
   "Details": null, "UpdatedOnUTC": "2024-01-01T10:00:00+02:00", "Extra": 1},
  "withdrawn", null, [],
  {"Manufacturer": "Bolt", "SKU": "A-1", "Category": null, "Title": "Lamp",
   "Details": "plain", "UpdatedOnUTC": "2024-01-01T00:00:00.123456Z"},
  {"Manufacturer": "Bolt", "SKU": "B-9", "Category": "Home", "Title": "No details",
   "details": {}, "UpdatedOnUTC": "not a time"}
]"""
PRODUCT_ROWS = [
    (
        "Acme",
        "A-1",
        "Tools",
        "Hammer",
        '{"colors":["red"],"weight":1.5}',
        datetime(2024, 1, 1),
    ),
    ("Acme", "A-1", "Tools", "Claw hammer", "[1,2]", datetime(2024, 1, 2)),
    ("Acme", "1002", "Tools", "Saw", "null", datetime(2024, 1, 1, 8)),
    ("Bolt", "A-1", None, "Lamp", '"plain"', datetime(2024, 1, 1, 0, 0, 0, 123456)),
]

HEADER = "manufacturer,sku,price,quantity\n"
NORTH_LIST = (
    HEADER + 'Acme,A-1,9.99,5\n"Bolt, Inc",A-1,4.5,2.0\n"The ""Best"" Co",007,,3\n'
)
NORTH_ROWS = [
    ("Acme", "A-1", 9.99, 5),
    ("Bolt, Inc", "A-1", 4.5, 2),
    ('The "Best" Co', "007", None, 3),
]
SOUTH_LIST = "SKU,Manufacturer,Quantity,Price\nA-1,Acme,1,10.25\n,Acme,4,1.0\n"
SOUTH_ROWS = [("Acme", "A-1", 10.25, 1), ("Acme", None, 1.0, 4)]


def make_product_record(
    sku="A-1", title="Saw", updated="2024-01-01", details=None
) -> dict:
    return {
        "Manufacturer": "Acme",
        "SKU": sku,
        "Category": "Tools",
        "Title": title,
        "Details": details,
        "UpdatedOnUTC": updated,
    }


def product_feed(*records: dict) -> str:
    return json.dumps(records)
