"""Generate small tables from short lists of edge-case values, so ties, nulls and duplicates are common.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import datetime
import json
import random

from tests.messy_pages import generate_messy_pages
from tests.support import parse_timestamp

DAYS = (
    "1969-12-31 2001-01-01 2024-08-30 2024-09-01 2024-09-02 2024-09-29 2024-09-30 2024-10-01 2024-10-02 "
    "2024-10-30 2024-10-31 2024-11-03 2024-11-14 2024-11-29 2024-11-30 2024-12-01"
).split()
TIMES_OF_DAY = [
    "00:00:00",
    "01:30:00",
    "02:00:00",
    "02:00:00.5",
    "02:30:00.500001",
    "09:15:00",
    "23:59:59.999999",
]
LOAD_DELAY_HOURS = [-200, 0, 11, 11, 22, 24, 26, 72, 74, 200]
URLS = [
    None,
    "",
    " ",
    "https://s.example/a",
    " HTTPS://S.EXAMPLE/A ",
    "https://s.example/a/",
    "https://s.example/É",
]
URLS += [
    "https://s.example/é",
    "https://s.example/b\t",
    "https://s.example/b//",
    "https://s.example/🌟",
    "～",
]
BRANDS = [
    None,
    "",
    "Zorvan",
    " Zorvan ",
    "zorvan",
    "Zorvin",
    "Zorvins",
    "Zorvan\t",
    "Zørvan",
    "Zorva",
]
BRANDS += ["ALL", "Kel Bay"]
CATEGORY_PATHS = [
    None,
    "",
    "/",
    "Food",
    " Food /Rice",
    "Food/Rice",
    "Food//Rice/ ",
    "ALL",
    "Home/a/b/c/d/e/f",
    "food\t/x",
]
NAMES = [
    None,
    "",
    "?!",
    "Zorvan Fine Rice - 1kg",
    "ZORVAN RICE FINE 1KG",
    "Zorvan Rice Fine 1kg Pack",
    "Rice",
    "rice!",
]
NAMES += ["Kel  Bey Soap 2x50g", "Crème Zørvan 🌟", "kel"]
PRICES = [None, -5, 0, 1, 20, 90, 91, 100, 100, 100, 100, 110, 500, 501, 2_147_483_647]
SIZES = [
    None,
    "Each",
    "0g",
    "500g",
    "0.5 KG",
    "2x250g",
    "450g",
    "1.005L",
    "1005ml",
    "999999x999999.999kg",
    "1.2345g",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-11-30 24:00:00",
    "30/11/2024 10:00:00",
    "2024-11-30 02:00:00\t",
]
TIMESTAMP_STRINGS += ["2024-11-30 2:00:00", "2024-11-30", "2024-11-30 02:00:00\n"]
TIMESTAMP_STRINGS += ["2024-03-10 02:30:00", "2024-12-05 08:00:00"]
TIMESTAMP_STRINGS += 3 * [
    " 2024-11-30 02:00:00 ",
    "2024-11-30 23:59:59",
    "2024-11-03 01:30:00",
    "2024-10-15 09:15:00",
]
PRICE_STRINGS = [
    None,
    "",
    "0",
    ".12",
    "12.",
    "12.7",
    "-12.7",
    "+7",
    "-.5",
    "12x",
    "1e3",
    "NaN",
    "12\t",
    "2147483648",
]
PRICE_STRINGS += 2 * [" 100 ", "100", "49", "201.99", "999999999", "١٢"]
DISPLAY_PRICES = [
    None,
    "LUM 1,299.125",
    "LUM 1,299 - LUM 1,500",
    "12|3",
    "Lum. 450",
    "n/a",
    ".",
    "12,345,678,901",
]
FILE_NAMES = [
    "20241203-001.json",
    "20241203-002.json",
    "20241130-1.json",
    "20240231-1.json",
    "late.json",
    "-1.json",
]
FILE_NAMES += ["2024113-1.json", "202411301-1.json", "a b=%20.json"]
EPOCHS = [
    None,
    "",
    "0",
    "-0.9",
    "-5",
    " 1733961599.99 ",
    "1733961599000",
    "4102444800",
    "-2208988801",
    "12.",
    "1e9",
]
EPOCHS += ["253402300799", "253402300800", "99999999999999999999", "1710037800"]
MALFORMED_FILES = [
    "",
    " ",
    "[",
    '[{"sku": "a"}',
    '[{"sku": "a"}] x',
    '[{"sku": "a"}][]',
    '{"sku": "a"}',
    "[1]",
    "null",
]
MALFORMED_FILES += [
    '[{"sku": "a"}, null]',
    "[{'sku': 'a'}]",
    '[[{"sku": "a"}]]',
    '[{"sku": "a"}], []',
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"error": "x"}',
    '{"products": null}',
    '{"products": {}}',
    '[{"products": []}]',
]
MALFORMED_BODIES += [
    '{"products": [{"id": "1"}]',
    '{"products": [{"id": "1"}]} x',
    '{"products": [{"id": "1"}], "a": }',
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict | tuple]]:
    """Generate rows, keyed by table name, for :func:`tests.support.write_tables`."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_with_duplicates(count: int, factory) -> list[dict]:
        rows = [factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def make_listing() -> dict:
        skus = [
            None,
            "",
            " ",
            "S1",
            " S1",
            "s1",
            *(12 * [None]),
            f"S{rng.randrange(900)}",
        ]
        choices = {
            "sku": skus,
            "brand": BRANDS,
            "category": CATEGORY_PATHS,
            "name": NAMES,
            "item_url": URLS,
        }
        return {name: pick(values) for name, values in choices.items()}

    def make_observation() -> dict:
        day = pick(DAYS)
        loaded_at = parse_timestamp(day) + datetime.timedelta(
            hours=pick(LOAD_DELAY_HOURS)
        )
        return {
            **make_listing(),
            "created_at": parse_timestamp(f"{day} {pick(TIMES_OF_DAY)}"),
            "loaded_at": loaded_at,
            "price": pick(PRICES),
        }

    def make_grocer_fields() -> dict:
        stock_status = pick(
            [None, "inStock", "lowStock", "outOfStock", "outOfStock", " outOfStock"]
        )
        choices = {
            "item_size": SIZES,
            "category_hierarchy": CATEGORY_PATHS,
            "supplier": BRANDS,
        }
        return {
            "stock_status": stock_status,
            **{name: pick(values) for name, values in choices.items()},
        }

    def make_market_observation() -> dict:
        return {
            **make_observation(),
            "prev_price": pick(PRICES),
            "rating": pick([None, float("nan"), 4.5]),
        }

    def make_feed_record() -> dict:
        return {
            **make_listing(),
            "created_at": pick(TIMESTAMP_STRINGS),
            "price": pick(PRICE_STRINGS),
        }

    def make_market_record() -> dict:
        return {
            **make_feed_record(),
            "file_name": pick(FILE_NAMES),
            "prev_price": pick(DISPLAY_PRICES),
            "rating": pick(
                [None, " 4.3 ", "4.3 out of 5", "4.", "out of 5", "1d", "Infinity"]
            ),
            "voters": pick(
                [None, "4.3 out of 5(1,204)", "(x)(7)", "(12345678901)", "( 3)"]
            ),
            "discount": pick([None, "13%", "-13.5%", "5 % or 7%", "1.2.3%", "%"]),
        }

    def make_grocer_record() -> dict:
        fields = {
            **make_feed_record(),
            **make_grocer_fields(),
            "file_name": pick(FILE_NAMES),
        }
        return {**fields, "availability_status": pick([None, True, False])}

    def make_catalog_row() -> dict:
        prices = [None, float("nan"), 0.0, 1.5]
        links = [None, {"href": "/a", "rel": None}, {"href": None, "rel": "self"}]
        return {
            "source_id": pick([None, "1", "NaN"]),
            "name": pick([None, None, "", "NaN"]),
            "fetched_at": parse_timestamp("2024-11-03 01:30:00"),
            "offer_ends": pick(EPOCHS),
            "category": pick(
                [
                    None,
                    [],
                    [None],
                    [{"level": 1, "name": "a"}, {"level": None, "name": None}],
                ]
            ),
            "badges": pick([None, [], [None, "é/"], ["new", "new"]]),
            "brand": pick([None, {"name": None}, {"name": "Zorvan"}]),
            "price": pick(
                [None, *(3 * [{"offer": pick(prices), "regular": pick(prices)}])]
            ),
            "stock": pick(
                [
                    None,
                    {"stock_level_status": None, "value": -3},
                    {"stock_level_status": "x"},
                ]
            ),
            "links": pick([None, {"product_url": pick(links), "image": pick(links)}]),
        }

    def make_feed_content() -> str:
        extra_fields = [
            {},
            {"price": 1299},
            {"sellerName": " A ", "badges": ["é", 'say "hi"']},
        ]
        extra_fields += [{"shippingInfo": {"days": 2}}, {"SKU": True, "badges": []}]
        return json.dumps(
            [
                {**make_feed_record(), **pick(extra_fields)}
                for _ in range(rng.randrange(5))
            ],
            indent=1,
        )

    def make_api_product() -> dict:
        choices = {
            "id": ["7", None],
            "category": [None, [], [{"name": "Rice"}, {"name": "Food"}], [None]],
            "brand": [None, {}, {"name": "Zorvan"}],
            "price": [
                None,
                {},
                {"formattedValue": ""},
                {"formattedValue": "LUM1,299.50"},
                {"formattedValue": "free"},
            ],
            "stock": [None, {}, {"stockLevelStatus": "inStock", "value": 3}],
            "links": [
                None,
                {"productUrl": None},
                {"productUrl": {"href": ""}},
                {"productUrl": {"href": "/p/7"}},
            ],
            "availability": [None, {}, {"isAvailable": True, "max": 24}],
            "isExpress": [None, True],
            "VAT": ["B"],
        }
        return {
            name: pick(values) for name, values in choices.items() if rng.random() < 0.8
        }

    def make_api_body() -> str:
        pagination = [
            None,
            {},
            {
                "totalPages": pick([0, 2, 3, 4]),
                "currentPage": pick([None, -1, 0, 1, 2, 3, 9]),
            },
        ]
        products = [make_api_product() for _ in range(rng.randrange(4))]
        return json.dumps(
            {"products": products, "pagination": pick(pagination + 4 * pagination[2:])}
        )

    directories = [
        "market/",
        "market/",
        "market/",
        "grocer/",
        "pharmacy/",
        "market/old/",
        "",
    ]
    name_templates = [
        "20241203-{}.json",
        "20241204-{}.json",
        "20241204-{}.json",
        "manual {}%41.json",
        "20241203-{}.JSON",
    ]
    paths = [f"market/20241203-9{i}.json" for i in range(len(MALFORMED_FILES))]
    paths += [pick(directories) + pick(name_templates).format(i) for i in range(50)]
    contents = [*MALFORMED_FILES, *(make_feed_content() for _ in range(50))]
    bodies = [*MALFORMED_BODIES, *(make_api_body() for _ in range(60))]
    return {
        "market_prices": generate_with_duplicates(900, make_market_observation),
        "grocer_prices": generate_with_duplicates(
            700, lambda: {**make_observation(), **make_grocer_fields()}
        ),
        "market_feed": generate_with_duplicates(400, make_market_record),
        "grocer_feed": generate_with_duplicates(150, make_grocer_record),
        "grocer_catalog": generate_with_duplicates(120, make_catalog_row),
        "feed_files": [
            (path, parse_timestamp(pick(DAYS[2:])), content)
            for path, content in zip(paths, contents)
        ],
        "grocer_responses": [
            (i, rng.randrange(25), "u", parse_timestamp(pick(DAYS[-3:])), body)
            for i, body in enumerate(bodies)
        ],
        "brand_list": list(enumerate([None, " ", *BRANDS[2:5], *BRANDS[8:]])),
        **generate_messy_pages(rng),
    }
