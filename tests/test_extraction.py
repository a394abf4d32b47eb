"""Tests for extraction and feed export. All pages defined here, valid or malformed, are synthetic."""

import html
import json
import re
from collections import Counter, defaultdict

import pytest

from shelftrail.plans.extraction import export, pharmacy
from shelftrail.plans.extraction.coverage import extraction_field_coverage
from shelftrail.plans.quality.crawl_checks import pagination_walk
from shelftrail.sources.feeds import write_feed
from shelftrail.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    create_df,
    read_records,
    collect_sorted_rows,
    write_tables,
)

NOON = parse_timestamp("2024-11-24 12:00")


@pytest.fixture(params=["sample_dir", "messy_dir"])
def pages_dir(request):
    return request.getfixturevalue(request.param)


# Both page datasets are regular enough to parse with regexes, which gives an independent reference parser.
def attribute(markup, tag_pattern, name):
    tag_match = re.search(tag_pattern, markup)
    attribute_match = tag_match and re.search(
        rf" {name}=([\"'])(.*?)\1", tag_match[0], re.S
    )
    return html.unescape(attribute_match[2]) if attribute_match else None


def build_start_tag_pattern(css_class, tag=r"\w+"):
    return rf"<{tag} [^>]*class=[\"'](?:[^\"']* )?{css_class}(?: [^\"']*)?[\"'][^>]*>"


def text(markup, css_class, end_tag):
    match = re.search(
        f"{build_start_tag_pattern(css_class)}(.*?){end_tag}", markup, re.S
    )
    return html.unescape(re.sub("<[^>]*>", "", match[1])) if match else None


def extract_number(raw_text, pattern=r"\d*\.?\d{0,2}"):
    return re.match(pattern, re.sub("[^0-9|.]", "", raw_text))[0]


def strip_comments_and_scripts(page):
    return re.sub("<!--.*?-->|<script>.*?</script>", "", page["html"] or "", flags=re.S)


def read_pharmacy_payloads(data_dir):
    for response in read_records(data_dir, "pharmacy_responses"):
        try:
            payload = json.loads(json.loads(response["body"])["d"])
        except (TypeError, ValueError):
            continue
        if payload["status"] == "success":
            yield response, payload


def extract_brand_items(payload):
    tags = re.findall("<li[^>]*>", payload["brands"] or "")
    return [
        (attribute(tag, ".*", "data-brandid"), attribute(tag, ".*", "data-name"))
        for tag in tags
    ]


def test_market_listings_match_reference_parser(spark, pages_dir):
    expected = []
    for page in read_records(pages_dir, "market_pages"):
        section = "".join(
            re.findall("<section.*</section>", strip_comments_and_scripts(page), re.S)
        )
        for position, card in enumerate(
            re.findall("<article.*?</article>", section, re.S), start=1
        ):
            link_pattern, price = build_start_tag_pattern("core"), text(
                card, "prc", "</div>"
            )
            if re.search(link_pattern, card) and price is not None:
                ids = (
                    attribute(card, link_pattern, name)
                    for name in ("data-id", "data-brand", "data-category")
                )
                fields = (
                    ("stars", "</div>"),
                    ("rev", "</a>"),
                    ("old", "</div>"),
                    ("_dsct", "</div>"),
                )
                texts = (
                    text(card, "name", "</h3>"),
                    extract_number(price),
                    *(text(card, *field) for field in fields),
                )
                href = attribute(card, link_pattern, "href")
                url = None if href is None else f"https://market.example{href}"
                expected.append(
                    (page["page_id"], position, page["fetched_at"], *ids, *texts, url)
                )
    assert expected
    assert_rows_equal(export.extract_market_listings(spark, pages_dir), expected)


def test_babyshop_listings_match_reference_parser(spark, pages_dir):
    expected = []
    for page in read_records(pages_dir, "babyshop_pages"):
        category = re.search(r"collections/([\w+-]+)", page["url"], re.ASCII)
        for position, block in enumerate(
            re.split(
                build_start_tag_pattern("product-details"),
                strip_comments_and_scripts(page),
            )[1:],
            start=1,
        ):
            name, price = text(block, "title", "</span>"), text(
                block, "money", "</span>"
            )
            href = attribute(
                block, build_start_tag_pattern("product-info__caption"), "href"
            )
            if None not in (name, price, href):
                reviews = (
                    attribute(block, build_start_tag_pattern("prev-badge"), name)
                    or None
                    for name in ("data-average-rating", "data-number-of-reviews")
                )
                expected.append(
                    (
                        page["page_id"],
                        position,
                        page["fetched_at"],
                        category and category[1],
                        name.strip(" \t\n"),
                    )
                    + (
                        attribute(block, build_start_tag_pattern("badge"), "data-id"),
                        extract_number(price, r"\d*"),
                    )
                    + (
                        (text(block, "sold_out", "</div>") or "").strip() or "In store",
                        *reviews,
                    )
                    + (
                        "https://babyshop.example/collections"
                        + href.replace("/collections", ""),
                    )
                )
    assert expected
    assert_rows_equal(export.extract_babyshop_listings(spark, pages_dir), expected)


def test_pharmacy_products_match_reference_parser(spark, pages_dir):
    payloads = list(read_pharmacy_payloads(pages_dir))
    brands = {
        name.lower()
        for _, payload in payloads
        for _, name in extract_brand_items(payload)
        if name
    }
    expected, matches = [], {}
    for response, payload in payloads:
        for position, card in enumerate(
            re.split(build_start_tag_pattern("col-sm-4"), payload["products"] or "")[
                1:
            ],
            start=1,
        ):
            name, link = (
                attribute(
                    card, build_start_tag_pattern("prd-titlel") + "<a[^>]*>", attr
                )
                for attr in ("title", "href")
            )
            if name is not None:
                if name not in matches:
                    matches[name] = brute_force.find_closest_brand(
                        brute_force.normalize_text(name), brands
                    )
                raw_prices = (
                    text(card, css_class, "</div>")
                    for css_class in ("pricesale", "price")
                )
                expected.append(
                    (
                        response["response_id"],
                        position,
                        response["fetched_at"],
                        name,
                        *matches[name],
                    )
                    + (
                        attribute(
                            card,
                            build_start_tag_pattern("product-item"),
                            "data-category",
                        ),
                        link,
                    )
                    + tuple(
                        extract_number(price) if price else None for price in raw_prices
                    )
                    + (
                        attribute(
                            card, build_start_tag_pattern("prd-description"), "href"
                        ),
                    )
                )
    assert expected
    assert_rows_equal(export.extract_pharmacy_products(spark, pages_dir), expected)

    def find_best_weighted_match(name):
        scored = [
            (name, brand, brute_force.weighted_score(name, brand)) for brand in brands
        ]
        return min(scored, key=lambda row: (-row[2], -len(row[1]), row[1]))

    assert_rows_equal(
        pharmacy.brand_match_weighted_score(spark, pages_dir),
        map(find_best_weighted_match, matches),
    )


def test_brand_dictionary_matches_reference_parser(spark, pages_dir):
    entries_by_brand = defaultdict(list)
    for response, payload in read_pharmacy_payloads(pages_dir):
        for index, (brand_id, name) in enumerate(extract_brand_items(payload)):
            if brand_id is not None and name is not None:
                entries_by_brand[brand_id].append(
                    (response["fetched_at"], response["response_id"], index, name)
                )
    expected = [
        (
            brand_id,
            max(entries)[3],
            max(entries)[0],
            len({entry[3] for entry in entries}),
            len({entry[1] for entry in entries}),
        )
        for brand_id, entries in entries_by_brand.items()
    ]
    assert expected
    assert_rows_equal(pharmacy.pharmacy_brand_dictionary(spark, pages_dir), expected)


def test_pagination_walk_follows_every_crawl(spark, data_dir):
    crawls = defaultdict(dict)
    for page in sorted(
        read_records(data_dir, "market_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        href = attribute(
            strip_comments_and_scripts(page),
            "<a [^>]*aria-label=.Next Page.[^>]*>",
            "href",
        )
        crawls[page["crawl_id"]][page["url"]] = (
            None if href is None else f"https://market.example{href}"
        )
    expected = []
    for crawl_id, next_links in crawls.items():
        path = brute_force.walk(next_links, next(iter(next_links)))
        next_url = next_links[path[-1]]
        stop_reason = (
            "end"
            if next_url is None
            else "loop" if next_url in next_links else "missing"
        )
        expected.append((crawl_id, len(next_links), len(path), path[-1], stop_reason))
    assert_rows_equal(pagination_walk(spark, data_dir), expected)


def test_skipped_cards_are_counted_and_reported(spark, tmp_path):
    cards = [
        "<div class=prc>1</div>",
        "<a class=core></a>",
        "<a class=core><div class=prc>n/a</div></a>",
    ]
    page = "<section class=card>" + "".join(
        f"<article class=c-prd>{card}</article>" for card in cards
    )
    pages = [
        (1, 1, "u", NOON, page),
        (2, 1, "u", NOON, None),
        (3, 1, "u", NOON, "<![x"),
    ]
    data_dir = write_tables(tmp_path / "data", market_pages=pages)
    records_df = export.extract_market_listings(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        records_df.select("page_id", "position", "price", "item_url"),
        [(1, 3, "", None)],
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped/market").drop("file_date")
    assert_rows_equal(
        skipped_df,
        [
            (1, 1, "no_link"),
            (1, 2, "no_price"),
            (2, None, "no_products"),
            (3, None, "no_products"),
        ],
    )


def test_field_coverage_detects_renamed_css_class(spark, tmp_path):
    def build_page(*price_classes):
        cards = (
            f"<article class=c-prd><a class=core href=/a><div class={name}>5</article>"
            for name in price_classes
        )
        return "<section class=card>" + "".join(cards)

    next_day = parse_timestamp("2024-11-25 12:00")
    pages = [
        (1, 1, "u", NOON, build_page("prc", "prc")),
        (2, 1, "u", next_day, build_page("prc", "cost")),
        (3, 1, "u", next_day, None),
    ]
    renamed_cards_page = (
        4,
        1,
        "u",
        parse_timestamp("2024-11-26 12:00"),
        build_page("prc").replace("c-prd", "tile"),
    )
    report_df = extraction_field_coverage(
        spark, write_tables(tmp_path, market_pages=[*pages, renamed_cards_page])
    )
    price_coverage_df = report_df.filter("field = 'price'").selectExpr(
        "day(day)", "pages", "products", "filled", "share"
    )
    assert_rows_equal(
        price_coverage_df, [(24, 1, 2, 2, 1.0), (25, 2, 2, 1, 0.5), (26, 1, 0, 0, 0.0)]
    )


def test_field_coverage_detects_renamed_json_key_despite_defaults(spark, tmp_path):
    body = json.dumps(
        {
            "products": [
                {
                    "name": "Rice",
                    "cost": {"formattedValue": "5"},
                    "inventory": {"value": 1},
                }
            ]
        }
    )
    report_df = extraction_field_coverage(
        spark, write_tables(tmp_path, grocer_responses=[(1, 1, "u", NOON, body)])
    )
    assert_rows_equal(report_df.filter("share > 0").select("field"), [("name",)])
    assert_rows_equal(
        report_df.filter("field = 'price'").select("products", "share"), [(1, 0.0)]
    )


def test_field_coverage_counts_match_extracted_records(spark, data_dir):
    extractors = {
        "market": export.market_cards,
        "grocer": lambda responses_df: export.grocer_products(
            responses_df, with_defaults=False
        ),
        "babyshop": lambda pages_df: export.babyshop_blocks(
            pages_df, with_defaults=False
        ),
        "pharmacy": pharmacy.pharmacy_cards,
    }
    page_counts = Counter()
    product_counts = Counter()
    filled_counts = Counter()
    for source, extraction in export.EXTRACTIONS.items():
        page_counts.update(
            (source, page["fetched_at"].date())
            for page in read_records(data_dir, extraction.table)
        )
        for product in (
            extractors[source](read_table(spark, data_dir, extraction.table))
            .toArrow()
            .to_pylist()
        ):
            for field in product.keys() & extraction.shop.feed_fields.keys() - {
                "created_at"
            }:
                key = source, product["created_at"].date(), field
                product_counts[key] += product["position"] is not None
                filled_counts[key] += product["position"] is not None and product[
                    field
                ] not in (None, "")
    expected = [
        (
            *key[:2],
            page_counts[key[:2]],
            count,
            key[2],
            filled_counts[key],
            filled_counts[key] / max(count, 1),
        )
        for key, count in product_counts.items()
    ]
    assert_rows_equal(extraction_field_coverage(spark, data_dir), expected)


def test_pharmacy_without_brand_lists_leaves_brands_null(spark, tmp_path):
    card = "<div class=col-sm-4><h2 class=prd-titlel><a title='Syrup'></a></h2><div class=price></div></div>"
    responses = [
        (
            response_id,
            "u",
            NOON,
            json.dumps(
                {"d": json.dumps({"status": status, "products": card}) + suffix}
            ),
        )
        for response_id, (status, suffix) in enumerate(
            [("success", ""), ("failed", ""), ("success", "}")]
        )
    ]
    data_dir = write_tables(tmp_path, pharmacy_responses=responses)
    assert_rows_equal(
        export.extract_pharmacy_products(spark, data_dir),
        [(0, 1, NOON, "Syrup", *(7 * [None]))],
    )
    assert_rows_equal(
        pharmacy.brand_match_weighted_score(spark, data_dir), [("Syrup", None, None)]
    )


def test_all_shops_export_numbered_files_of_configured_size(spark, data_dir, tmp_path):
    report = collect_sorted_rows(
        export.extract_all_shops(spark, data_dir, str(tmp_path))
    )
    page_counts = Counter(
        (name, f"{page['fetched_at']:%Y%m%d}")
        for name, extraction in export.EXTRACTIONS.items()
        for page in read_records(data_dir, extraction.table)
    )
    assert {row[:2]: row[2] for row in report} == page_counts
    for source, date, _, record_count, file_count in report:
        paths = sorted(tmp_path.glob(f"landing/{source}/{date}*"))
        assert [path.name for path in paths] == [
            f"{date}-{number:03d}.json" for number in range(1, file_count + 1)
        ]
        full_files, remainder = divmod(
            record_count, batch_size := export.EXTRACTIONS[source].shop.records_per_file
        )
        assert [len(json.loads(path.read_text())) for path in paths] == full_files * [
            batch_size
        ] + [remainder] * bool(remainder)


def test_unknown_shop_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="bakery"):
        export.extract_all_shops(spark, empty_dir, shops=["bakery"])


def test_export_recovers_from_interrupted_run_and_rejects_stale_files(spark, tmp_path):
    schema = "page int, created_at timestamp_ntz, sku string"
    records_df = create_df(
        spark, schema, [(page, NOON, f"é{page}") for page in range(25)]
    )

    def export_and_read(df):
        write_feed(df, str(tmp_path), "market", ["page"], records_per_file=10)
        return {path.name: path.read_text() for path in (tmp_path / "market").iterdir()}

    first_export = export_and_read(records_df)
    written_rows = [
        tuple(record.values())
        for content in first_export.values()
        for record in json.loads(content)
    ]
    assert_rows_equal(
        written_rows, [("2024-11-24 12:00:00", f"é{page}") for page in range(25)]
    )
    (tmp_path / "market" / "20241124-002.json").write_text("[{")
    assert export_and_read(records_df.repartition(5)) == first_export
    with pytest.raises(FileExistsError, match="20241124-002.json"):
        export_and_read(records_df.filter("page < 5"))
    assert {
        path.name: path.read_text()
        for path in tmp_path.rglob("*")
        if path.name != "market"
    } == first_export
