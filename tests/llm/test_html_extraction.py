"""Tests for main-text extraction on synthetic pages, and for the minimum cut against brute force."""

import random
import time
from itertools import combinations, count, product

import pytest

from shelftrail.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from shelftrail.llm.min_cut import minimum_cut
from tests.llm.layouts import STYLES, RandomPage
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 25)
REMARK = generate_text(4, 90)
NAV_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>Yes.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nPart\n\nYes.\n\n{TWO}"

LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_HTML}</header><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    f"<div id=topNav>{NAV_HTML}</div><div class=cookie-bar>{OTHER}</div><div class='post-body'>{ARTICLE_HTML}</div>"
    f"<div id=comments><h3>Comments</h3><article><p>{REMARK}<p>{REMARK}</article></div>",
    f"<div>{NAV_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_HTML}<p>{OTHER}</div></div><div>© Site</div>",
    f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<tr><td>We use cookies. All rights reserved.</table>",
    f"<body class=sidebar><form><div class='page sidebar-left'><nav>{NAV_HTML}</nav><main>{ARTICLE_HTML}</main></div></form>",
    f"<article><header><h1>Title</h1><p>By Anon</header><p>{ONE}<div class=ad>{OTHER}</div><h2>Part</h2><p>Yes."
    f"<script>'</p>'</script><p hidden>{OTHER}</p><p>{TWO}<form><label>Mail</label><button>Go</button></form>",
    f"<nav>{NAV_HTML}</nav><h1>Title</h1><div><div><p>{ONE}</div><div><h2>Part</h2><p>Yes.<p>{TWO}</div></div>",
    f"<div>{NAV_HTML}</div><div><h1>Title</h1>{ONE}<br> <br>Part<br><br>Yes.<br><br>{TWO}</div><footer>{OTHER}",
    f"<main><article>{ARTICLE_HTML}</article><section><div><p>{OTHER}</div><div><p>{OTHER}</div></section></main>",
    f"<div class=main-header><h1>Site</h1></div><div>{ARTICLE_HTML}</div><div>{4 * f'<div><b>Anon</b><p>{REMARK}</div>'}",
    f"<a href=/><p>Skip</a></p><article class='post share-enabled'>{ARTICLE_HTML}</article><aside>{3 * REMARK}</aside>",
]
EXTRACTION_CASES = {
    "<article><p>a&nbsp;&amp;\n\t<b>b</b>c &lt;p&gt; &#x1F600;<br>d.</article>": "a & bc <p> 😀 d.",
    f"<article><p><b>{ONE}<br><p>All rights reserved.</article><footer>© x": f"{ONE}\n\nAll rights reserved.",
    f"<article><p>{ONE}<p><a href=x>A source</a><p>{TWO}</article>": f"{ONE}\n\nA source\n\n{TWO}",
    f"<div class=ad>{OTHER}</div><article><h1>Hi</h1><p>Hi</article><footer>{OTHER}</footer>": "Hi\n\nHi",
    f"<article><p>{ONE}<svg><title/><text>no</text></svg> <span style='display: none'>no</span>End.": f"{ONE} End.",
    f"<title>{ONE}</title><nav>{NAV_HTML}</nav><!-- {ONE} --><article></article><footer>{OTHER}</footer>": "",
    ONE: ONE,
}


def create_pages_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, html string, text string", records)
    )


def test_minimum_cut_matches_brute_force():
    rng = random.Random(9)
    for _ in range(300):
        node_scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*pair, rng.randint(0, 5))
            for pair in combinations(range(7), 2)
            if rng.random() < 0.35
        ]

        def compute_cost(labels):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return cut_weight - sum(
                score for score, label in zip(node_scores, labels) if label
            ), sum(labels)

        assert tuple(minimum_cut(node_scores, edges)) == min(
            product([False, True], repeat=7), key=compute_cost
        )


@pytest.mark.parametrize(
    "html, expected",
    [*((html, ARTICLE_TEXT) for html in LAYOUTS), *EXTRACTION_CASES.items()],
    ids=count(),
)
def test_extracts_article_with_prior_weights(html, expected):
    assert main_text(html) == expected


def test_fitted_weights_handle_all_layouts_and_edge_cases(spark):
    long_case = (f"<article>{5000 * f'<p>{ONE}'}", "\n\n".join(5000 * [ONE]))
    cases = [
        *((html, ARTICLE_TEXT) for html in 2 * LAYOUTS),
        *EXTRACTION_CASES.items(),
        (None, ""),
        ("", ""),
        long_case,
    ]
    pages_df = create_pages_df(
        spark,
        [(index % 5 or None, html, "clash") for index, (html, _) in enumerate(cases)],
    )
    weights = fit_block_classifier(pages_df)
    assert weights != PRIOR_WEIGHTS
    assert_rows_equal(
        extract_main_text(pages_df, weights).select("html", "text"), cases
    )


@pytest.mark.parametrize(("style", "least_share"), list(zip(STYLES, [1.0, 1.0, 0.95])))
def test_exact_match_rate_on_held_out_random_layouts(spark, style, least_share):
    train_records = [
        (seed, RandomPage(seed, STYLES[seed % 3]).html, None) for seed in range(150)
    ]
    test_pages = {seed: RandomPage(seed, style) for seed in range(5000, 5300)}
    test_df = create_pages_df(
        spark, [(seed, page.html, None) for seed, page in test_pages.items()]
    )
    rows = collect_sorted_rows(
        extract_main_text(
            test_df, fit_block_classifier(create_pages_df(spark, train_records))
        ).select("page_id", "text")
    )
    assert sum(
        text == "\n\n".join(test_pages[seed].article) for seed, text in rows
    ) >= least_share * len(test_pages)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    assert fit_block_classifier(create_pages_df(spark, [])) == PRIOR_WEIGHTS
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit",
    [
        "<div>a",
        "<b>",
        "</i>",
        "<p>a.",
        "<a href=x><li>a",
        "<a href=x><div>",
        "<",
        "<!--",
        "&#",
        "<svg><title/>",
    ],
)
def test_parses_repetitive_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(f"<nav>x</nav>{20_000 * unit}<footer>x")
    assert time.process_time() - start_time < 5
