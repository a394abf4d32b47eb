"""Generate small tables of scraped pages with missing elements, decoy markup, HTML entities and mixed quotes.

All shops, products and malformed content are synthetic.
"""

from __future__ import annotations

import html
import json
import random

from tests.support import parse_timestamp

TIMES = [
    parse_timestamp("2024-11-24 00:00"),
    parse_timestamp("2024-11-24 23:59:59.999999"),
    parse_timestamp("2024-11-25 12:00"),
]
NAMES = [
    None,
    "",
    "Zorvan Syrup 50mg",
    " Kel  Bey <Soap> & Co\t",
    "Crème Zørvan's 🌟",
    "Balm ZORVIN",
    "kel",
]
BRANDS = [None, "", "Zorvan", "ZORVAN", "Kel Bay", "Zørvan & Kin", "Zorva"]
PRICES = [None, "", "LUM 1,299.125", "LUM 504 - LUM 630", "n/a", "12|3", " Lum. 450"]
LINKS = [None, "", "/a?x=1&y=2", "/collections/toys/products/collections-b"]
PAGE_PATHS = ["/p1", "/p2?sort=new&page=2", "/p3", "/p4"]
COLLECTION_PATHS = [
    "/collections/sleep_wear?page=9",
    "/search?q=a",
    "/collections/",
    "/collections//collections/a+b-é",
]
MALFORMED_PAGES = [None, "", "<h1>Service unavailable</h1>"]
MALFORMED_RESPONSES = [
    None,
    "",
    '{"d": null}',
    '{"d": "{\\"status\\": \\"success\\""}',
    '{"d": "{}',
    "<html>",
]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def element(
        self,
        tag: str,
        css_class: str | None,
        content: str = "",
        **attributes: str | None,
    ) -> str:
        non_null_attrs = [
            (name, value)
            for name, value in {"class": css_class, **attributes}.items()
            if value is not None
        ]
        self.chance.shuffle(non_null_attrs)
        quote = self.pick("\"'")
        attrs_html = "".join(
            f" {name.replace('_', '-')}={quote}{html.escape(value)}{quote}"
            for name, value in non_null_attrs
        )
        return f"<{tag}{attrs_html}>{content}</{tag}>"

    def text(self, tag: str, css_class: str, choices: list[str | None]) -> str:
        value = self.pick(choices)
        if value is None:
            return ""
        return self.element(
            tag, css_class, self.pick(["%s", "<b>%s</b>"]) % html.escape(value)
        )

    def several(self, factory) -> str:
        fragments = [factory() for _ in range(self.chance.randrange(5))]
        return "".join(fragments + fragments[:1])

    def market_card(self) -> str:
        rating = self.element(
            "div",
            "rev",
            self.text("div", "stars _s", [None, "4.3 out of 5"]) + "(1,204)",
        )
        content = (
            self.text("h3", "name", NAMES)
            + self.text("div", "prc", PRICES)
            + self.text("div", "old", PRICES)
        )
        content += self.text("div", "tag _dsct", [None, "-13%"]) + self.pick(
            ["", rating]
        )
        link_attrs = {
            "href": self.pick(LINKS),
            "data_id": self.pick([None, "S1"]),
            "data_brand": self.pick(BRANDS),
        }
        link = self.element(
            "a",
            self.pick(["core", "core", "hardcore"]),
            content,
            data_category="Food/Rice",
            **link_attrs,
        )
        return self.element("article", "prd c-prd", link)

    def market_page(self) -> str:
        def make_next_link() -> str:
            return self.element(
                "a",
                "pg",
                aria_label="Next Page",
                href=self.pick([None, "/gone", *PAGE_PATHS]),
            )

        decoys = f"<script>{make_next_link()}</script>{self.market_card()}"
        listing = self.element(
            "section",
            "card -fh",
            f"<!--{self.market_card()}-->" + self.several(self.market_card),
        )
        return decoys + listing + make_next_link() + make_next_link()

    def babyshop_block(self) -> str:
        content = self.element(
            "a",
            "product-info__caption",
            self.text("span", "title", NAMES),
            href=self.pick(LINKS),
        )
        content += self.element(
            "div",
            "shop-reviews",
            self.element("span", "badge", data_id=self.pick([None, "7"])),
        )
        content += self.text("span", "money", PRICES) + self.text(
            "span", "money", PRICES
        )
        content += self.text("div", "sold_out", [None, "", " \n", " Sold out "])
        review_attrs = {
            "data_average_rating": self.pick([None, "", "4.5"]),
            "data_number_of_reviews": self.pick(["", "3"]),
        }
        return self.element(
            "div",
            "product-details",
            content + self.element("div", "prev-badge", **review_attrs),
        )

    def babyshop_page(self) -> str:
        return f"<header>{self.text('span', 'money', PRICES)}</header><main>{self.several(self.babyshop_block)}</main>"

    def pharmacy_card(self) -> str:
        content = self.element(
            "h2",
            "prd-titlel",
            self.element("a", None, title=self.pick(NAMES), href=self.pick(LINKS)),
        )
        content += self.text("div", "price", PRICES) + self.text(
            "div", "price pricesale", PRICES
        )
        content += self.element("a", "prd-description more", href=self.pick(LINKS))
        item = self.element(
            "div",
            "product-item",
            content,
            data_category=self.pick([None, "Skin & Hair"]),
        )
        return self.element("div", "col-sm-4", item)

    def pharmacy_response(self) -> str:
        def make_brand_item() -> str:
            return self.element(
                "li",
                None,
                data_brandid=self.pick([None, "1", "2", " 2"]),
                data_name=self.pick(BRANDS),
            )

        payload = {
            "status": self.pick(["success", "success", "failed"]),
            "products": self.pick(
                [
                    None,
                    self.several(self.pharmacy_card),
                    self.several(self.pharmacy_card),
                ]
            ),
            "brands": self.pick([None, self.several(make_brand_item)]),
        }
        return json.dumps({"d": json.dumps(payload)})


def generate_messy_pages(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate rows for the three tables that contain HTML."""
    generator, pick = _PageGenerator(rng), rng.choice
    market_pages = [*MALFORMED_PAGES, *(generator.market_page() for _ in range(60))]
    babyshop_pages = [*MALFORMED_PAGES, *(generator.babyshop_page() for _ in range(30))]
    pharmacy_responses = [
        *MALFORMED_RESPONSES,
        *(generator.pharmacy_response() for _ in range(40)),
    ]
    return {
        "market_pages": [
            (
                i,
                rng.randrange(12),
                f"https://market.example{pick(PAGE_PATHS)}",
                pick(TIMES),
                page,
            )
            for i, page in enumerate(market_pages)
        ],
        "babyshop_pages": [
            (i, pick(COLLECTION_PATHS), pick(TIMES), page)
            for i, page in enumerate(babyshop_pages)
        ],
        "pharmacy_responses": [
            (i, "u", pick(TIMES), body) for i, body in enumerate(pharmacy_responses)
        ],
    }
