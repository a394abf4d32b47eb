"""Tests for column expressions on hand-picked values. The malformed JSON and HTML inputs are synthetic."""

import random
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelftrail.functions import documents, numbers, text, times
from shelftrail.functions.markup import FieldSelector, select_blocks
from shelftrail.functions.weighted_ratio import BrandIndex, comparable, weighted_ratio
from tests import brute_force
from tests.messy import MALFORMED_FILES
from tests.support import parse_timestamp, create_df


def evaluate(spark, function, values, data_type="string"):
    input_df = create_df(spark, f"number int, value {data_type}", enumerate(values))
    results = input_df.select(
        "number", function(col("value")).alias("result")
    ).toArrow()
    return results.sort_by("number")["result"].to_pylist()


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.price_text, {"LUM 1,299.125": "1299.12", "1,299 - 1,500": "12991500"}),
        (numbers.price_text, {"12|3": "12", "Lum. 450": ".45"}),
        (
            lambda value: numbers.price_text(value, decimals=False),
            {"LUM1,299.50": "1299", ".99": "", None: None},
        ),
        (numbers.parse_int, {"12.7": 12, "-12.7": -12, "-.5": 0, " +7 ": 7}),
        (numbers.parse_int, {"1e3": None, "2147483648": None, ".": None}),
        (
            numbers.parse_double,
            {"12.": 12.0, ".5": 0.5, "NaN": None, "1d": None, "4\n": None},
        ),
        (
            numbers.bracketed_count,
            {"4.3 out of 5(1,204)": 1204, "(x)(7)": 7, "(1234567890)": None},
        ),
        (numbers.percentage, {"-13%": 13.0, "5 % or 7.5%": 7.5, "%": None}),
        (
            lambda value: numbers.parse_pack_size(value)["quantity"],
            {"2 x 1.005 L": Decimal(2010), "Each": None},
        ),
        (numbers.size_in_name, {"Rice 5 Star - 2x1.5 L": "2x1.5 L", "5 goats": ""}),
        (
            text.without_trailing_slash,
            {"a//": "a/", " a/ ": "a", "/": "", "a /": "a ", "a/\n": "a/\n"},
        ),
        (
            text.word_set,
            {"Rice, RICE & crème 1kg": ["1kg", "cr", "me", "rice"], "K": []},
        ),
        (text.category_pieces, {" a / /b\t/": ["a", "b\t"], "": []}),
        (
            times.parse_timestamp,
            {
                " 2024-03-10 02:30:00 ": parse_timestamp("2024-03-10 02:30"),
                "2024-02-30 00:00:00": None,
            },
        ),
        (
            times.repair_timestamp,
            {
                None: parse_timestamp(times.DEFAULT_TIMESTAMP),
                "2024-11-30": parse_timestamp(times.DEFAULT_TIMESTAMP),
            },
        ),
        (
            times.parse_epoch,
            {
                "-1.9": parse_timestamp("1969-12-31 23:59:59"),
                "4102444800": parse_timestamp("2100-01-01"),
                "1733961599000": None,
            },
        ),
    ],
)
def test_text_is_parsed_as_documented(spark, function, expected):
    assert evaluate(spark, function, expected) == list(expected.values())


def test_epoch_seconds_round_down(spark):
    timestamps = [
        parse_timestamp("1969-12-31 23:59:59.5"),
        parse_timestamp("2024-03-10 02:30:00.9"),
    ]
    assert evaluate(spark, times.epoch_seconds, timestamps, "timestamp_ntz") == [
        -1,
        1710037800,
    ]


def test_parse_records_requires_valid_json_array_of_objects(spark):
    malformed = [
        *MALFORMED_FILES,
        '[{"sku": NaN}]',
        '[{"sku": "a"},]',
        '[{"sku": 01.5}]',
        '[{"x": "\t"}]',
        '[""]',
        None,
    ]
    assert evaluate(
        spark, lambda value: documents.parse_records(value, ["sku"]), malformed
    ) == len(malformed) * [None]


def test_parse_records_preserves_number_formatting(spark):
    content = '[{"price": 12.50}, {"price": -1E3}, {"price": -0}, '
    content += '{"price": "\\"price\\": 1.0"}, {"Price": 1}, {"price": [1]}]'
    [records, empty] = evaluate(
        spark,
        lambda value: documents.parse_records(value, ["price"]),
        [content, " [\n] "],
    )
    assert [record["price"] for record in records] == [
        "12.50",
        "-1E3",
        "-0",
        '"price": 1.0',
        None,
        "[1]",
    ]
    assert empty == []


HTML_CASES = {
    "<div class='x b'>A &amp; <b>B</b></div>": ["A & B"],
    "<DIV CLASS=b class=c>upper</DIV><div class='bb'>no</div>": ["upper"],
    "<!-- <div class=b>no</div> --><script>'<div class=b>'</script><template><div class=b></div></template>": [],
    "<div class=b>one<script>x</script><br>two<img src=a></div>three": ["onetwo"],
    "<div class=b><div/>inner</div>still</div>out": ["innerstill"],
    "<div class=b><span>open</div>after": ["open"],
    "<span><div class=b>stray</span> end</p></div>": ["stray end"],
    "<ul><li class=b>first<li class=b>second<ul><li>nested</ul></ul>": [
        "first",
        "secondnested",
    ],
    "<p class=b>para<div>block</div>": ["para"],
    "<h3 class=b>title</h2>rest": ["title"],
    "<div title='a > b' class=b>1 < 2 &lt; 3<!--></div>": ["1 < 2 < 3"],
    "<title><div class=b>no</div></title><div class=b>kept<span class='b": ["kept"],
    "<div class=b>outer<div class=b>cut\r\noff": ["outercut\noff", "cut\noff"],
    "<div class=b><svg><title/><style x='1'/></svg>one</div><div class=b>two</div>": [
        "one",
        "two",
    ],
    "<div class=b>one</div><script/><div class=b>no</div></script>": ["one"],
    "<iframe src=x><div class=b>no</div></iframe><div class=b>yes</div>": ["yes"],
    f"<p class=b>&#{5000 * '1'};<p class=b>&#{5000 * '0'}65;": ["\ufffd", "A"],
}


def test_html_parsing_matches_browser_behaviour(spark):
    pages = [*HTML_CASES, None]
    actual = evaluate(
        spark,
        lambda html: select_blocks(html, ".b", {"text": FieldSelector()})["text"],
        pages,
    )
    assert actual == [*HTML_CASES.values(), None]


def test_field_selectors_are_scoped_to_block_and_decode_only_complete_entities(spark):
    page = "<ul><li><a HREF='/x?a=1&copy=2&amp;b=&#39;&eacute;' href=again>one<li>two<li><a href>three</ul><a href=out>"
    [links] = evaluate(
        spark,
        lambda html: select_blocks(html, "li", {"href": FieldSelector("a", "href")})[
            "href"
        ],
        [page],
    )
    assert links == ["/x?a=1&copy=2&b='é", None, ""]


def test_random_well_formed_pages_match_xml_parser(spark):
    rng = random.Random(8)

    def build_random_element(depth):
        node = ElementTree.Element(rng.choice(["div", "span", "section"]))
        node.set("title", rng.choice(["a > b", "it's", "<!-- & -->"]))
        node.set("class", rng.choice(["b", "x b", "bx"]))
        node.text, node.tail = rng.choices(["", " ", "é & <b>", "&amp;"], k=2)
        node.extend(
            build_random_element(depth - 1) for _ in range(rng.randrange(depth + 1))
        )
        return node

    def extract_fields(block):
        matching_spans = (
            node
            for node in block.iterfind(".//span")
            if "b" in node.get("class").split()
        )
        return {
            "text": "".join(block.itertext()),
            "title": next((node.get("title") for node in matching_spans), None),
        }

    trees = [build_random_element(4) for _ in range(100)]
    pages = [
        ElementTree.tostring(tree, "unicode", short_empty_elements=False)
        for tree in trees
    ]
    selectors = {"text": FieldSelector(), "title": FieldSelector("span.b", "title")}
    expected = [
        [
            extract_fields(node)
            for node in tree.iter("div")
            if "b" in node.get("class").split()
        ]
        for tree in trees
    ]
    assert (
        evaluate(spark, lambda html: select_blocks(html, "div.b", selectors), pages)
        == expected
    )


@pytest.mark.parametrize(
    ("name", "brand", "score"),
    [
        ("Zorvan Labs", "zorvan labs!", 100),
        ("labs zorvan", "zorvan labs", 95),
        ("zorvan syrup 50mg", "zorvan", 90),
        ("kel labs cough syrup 50mg", "zorvan labs", 86),
        ("zorvan " + 10 * "syrup ", "zorvan", 60),
        ("zorvin", "zorvan", 83),
        ("zorvin syrup 50mg", "zorvan", 75),
        ("é", "é", 0),
    ],
)
def test_weighted_ratio_weights_component_scores(name, brand, score):
    assert weighted_ratio(comparable(name), comparable(brand)) == score


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abcdefg  -", max_size=45), st.text("abcdefg ", max_size=14))
def test_weighted_ratio_never_exceeds_upper_bound(name, brand):
    name, brand = comparable(name), comparable(brand)
    assert weighted_ratio(name, brand) <= BrandIndex([brand]).ceilings(name)[0]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("abcd  ", max_size=30),
    st.sets(st.text("abcd -", max_size=9), min_size=1, max_size=8),
)
def test_candidate_pruning_preserves_best_match(name, brands):
    sort_keys = [
        (-brute_force.weighted_score(name, brand), -len(brand), brand)
        for brand in brands
    ]
    assert BrandIndex(brands).best(name) == min(sort_keys)
