"""Tests for main-text extraction. All pages are synthetic; some are deliberately malformed."""

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.comparison import assert_rows, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df
from watchlake.llm.extraction import (
    INITIAL_WEIGHTS,
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    main_text,
)
from watchlake.llm.markup import TokenKind
from watchlake.llm.queries import page_texts

ONE = generate_text(45, 1)
TWO = generate_text(30, 2)
STORY = f"<h1>Title</h1><p>{ONE} <a href='/x?a>b'>a link</a>.<p>Fish &amp;\n chi<b>ps</b></p><ul><li>{TWO}<li>End</ul>"
EXPECTED_TEXT = f"Title\n\n{ONE} a link.\n\nFish & chips\n\n{TWO}\n\nEnd"
MENU_HTML = "<ul>" + "<li><a href=/>Home page</a></li>" * 6 + "</ul>"
COMMENT_HTML = f"<p>{generate_text(120, 'remark')}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{STORY}</article><div>{COMMENT_HTML}</div></main>",
    "named": f"<div id=topNav>{MENU_HTML}</div><div class='post has-sidebar'>{STORY}</div><div id=comments>{COMMENT_HTML}</div>",
    "anonymous": f"<div class=x7ad3f>{MENU_HTML}<div>We use cookies.</div><div>{STORY}</div><div><p>Nice post!</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{STORY}<tr><td>Copyright, all rights reserved</table>",
    "all in a form": f"<form><nav>{MENU_HTML}</nav><div>{STORY}</div><button>Send</button></form>",
    "menu left open": f"<nav>{MENU_HTML}<article>{STORY}</article><footer>{COMMENT_HTML}",
    "own header": f"<article><header>{STORY.replace('</h1>', '</h1></header>')}<footer>Tags</footer></article>",
    "furniture inside": "<article>"
    + STORY.replace(
        "<ul>",
        f"<div class='ad-slot'>{COMMENT_HTML}</div><script>x='</p>'</script><!-- <p>no --><p hidden>no<ul>",
    )
    + f"<section class=comments><article>{COMMENT_HTML}</article></section></article>",
}


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_is_maximum_sum_subarray(scores):
    sums = (
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[find_best_region(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><title>Tab</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "<",
                "<br>",
                "</p>",
                "&#x",
                ONE,
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_fits_weights_from_labelled_pages(spark):
    def make_labelled_page(seed):
        blocks = [generate_text(40, (seed, i)) for i in range(3)]
        return (
            f"<table><td>{generate_text(5 + seed % 20, seed)}</td></table><p>"
            + "<p>".join(blocks),
            "\n\n".join(blocks),
        )

    weights = fit_weights(
        make_df(
            spark,
            "html string, main_text string",
            [*map(make_labelled_page, range(40)), (None, "x"), ("x", None)],
        )
    )
    assert all(
        (weight > 0) == (kind <= TokenKind.LINK_WORD)
        for kind, weight in enumerate(weights)
    )
    for html, text in map(make_labelled_page, range(100, 118)):
        assert main_text(html) != main_text(html, weights) == text


def varied_page(number):
    """Return (page ID, HTML, main text) for a page with boilerplate marked by semantic tags, CSS classes or neither."""
    rng = random.Random(number)

    def sample_text(min_words, max_words):
        return generate_text(rng.randint(min_words, max_words), rng.random())

    def wrap_section(tag, css_class, content):
        opening_tag, closing_tag = [
            (tag, tag),
            (f"div class={css_class}", "div"),
            ("div", "div"),
        ][number % 3]
        return f"<{opening_tag}>{content}</{closing_tag}>"

    title, *blocks = (
        sample_text(1, 9),
        sample_text(20, 90),
        *(sample_text(1, rng.choice([5, 90])) for _ in range(rng.randrange(6))),
    )
    body = "".join(
        rng.choice(["<p>{}", "<div>{}</div>", "<blockquote>{}</blockquote>"]).format(
            block
        )
        for block in blocks
    )
    comments = "".join(
        f"<div><b>{sample_text(1, 2)}</b><p>{sample_text(5, 60)}</div>"
        for _ in range(rng.randrange(6))
    )
    sections = [
        wrap_section("dialog", "cookie-notice", sample_text(10, 30)),
        wrap_section("nav", "menu", MENU_HTML),
        wrap_section("article", "content", f"<h1>{title}</h1><div>{body}</div>"),
        wrap_section("aside", "comments", comments),
        wrap_section("footer", "footer", sample_text(5, 30)),
    ]
    return number, "".join(sections), "\n\n".join([title, *blocks])


def test_fitted_weights_generalize_to_pages_without_markup_hints(spark):
    pages_df = make_df(
        spark,
        "page_id bigint, html string, truth string",
        list(map(varied_page, range(600))),
    )
    extracted_df = extract_main_text(
        pages_df.where("page_id >= 300"),
        fit_weights(label_by_markup(pages_df.where("page_id < 300"))),
    )
    exact_match_rates = dict(
        rows_of(
            extracted_df.groupBy(col("page_id") % 3).agg(expr("avg(int(text = truth))"))
        )
    )
    assert (
        exact_match_rates[0] == exact_match_rates[1] == 1
        and exact_match_rates[2] >= 0.9
    )


def test_page_texts_returns_article_text(spark, data_dir):
    expected = []
    for page_id, url, html in rows_of(spark.read.parquet(f"{data_dir}/pages.parquet")):
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, data_dir), expected)


def test_edge_case_rows(spark):
    cases = [
        *[
            (None, ""),
            ("", ""),
            (f"<nav>{MENU_HTML}</nav>", ""),
            ("a < b<br>c", "a < b c"),
            ("a < b<br>c", "a < b c"),
        ],
        (
            f"<pre>&#{'0' * 9000}65;&#{'9' * 9000}; <i class=comment># code</i>",
            "A\N{REPLACEMENT CHARACTER} # code",
        ),
        ("<article>first tie</article><article>second tie</article>", "first tie"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + '<a b="' * 10_000, "deep"),
        (f"<p>{ONE}" * 10_000, "\n\n".join([ONE] * 10_000)),
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark, "page_id bigint, html string", [(None, html) for html, _ in cases]
        )
    )
    pages_df = pages_df.withColumn("text", lit("replaced"))
    extracted_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    assert_rows(
        extracted_df,
        [(None, html, *CONFLICTING_COLUMN_NAMES, text) for html, text in cases],
    )
    assert fit_weights(label_by_markup(pages_df.limit(0))) == INITIAL_WEIGHTS
    assert extract_main_text(pages_df.limit(0)).collect() == []
