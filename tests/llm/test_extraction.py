"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.extraction import (
    ExtractionWeights,
    extract_main_text,
    fit_extraction_weights,
    extract_page_text,
)
from creditloom.llm.learning import fit_logistic
from creditloom.llm.min_cut import find_min_cut_source_side
from tests.llm.corpora import assert_rows_preserved
from tests.support import get_physical_plan, collect_sorted_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first ferry left at dawn."
SECOND_PARAGRAPH = "Traders on the quay said that they had expected the work to take a good deal longer."
ARTICLE_HTML = (
    f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"
BOILERPLATE_HTML = "<p>This is a long and perfectly fluent sentence, which nevertheless is no part of the article.</p>"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/news>All the news from the coast</a></ul>"
)
RECIPE_STEPS = ["Boil", "Stir in salt", "Add the oats", "Wait", "Serve hot"]
RECIPE_HTML = "".join(f"<p>{step}</p>" for step in RECIPE_STEPS)
PAGE_SCHEMA = "page_id INT, html STRING"


@pytest.fixture(scope="module")
def news_costs(table):
    return fit_extraction_weights(
        table(
            PAGE_SCHEMA,
            *(
                (n, f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><p>Top")
                for n in range(200)
            ),
        )
    )


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            score for score, label in zip(node_scores, labels) if label
        ), sum(labels)

    assert tuple(find_min_cut_source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_HTML}",
        f"<main><article>{ARTICLE_HTML}<div class=share>{BOILERPLATE_HTML}</div><aside>{BOILERPLATE_HTML}</aside></article>{BOILERPLATE_HTML}</main>",
        f"<div id=content>{ARTICLE_HTML}</div><section id=comments><article>{BOILERPLATE_HTML * 30}</article></section>",
        f"<body class=has-sidebar><form><div class=sidebar-layout>{ARTICLE_HTML}<div class=sideBar>{BOILERPLATE_HTML}</div></form>",
        f"<article class='post tag-social has-comments'>{ARTICLE_HTML}</article><ol class=comment-list>{BOILERPLATE_HTML * 30}",
        f"<div class=a1>{BOILERPLATE_HTML}</div><div class=a2>{ARTICLE_HTML}</div><div class=a3>{f'<div>{BOILERPLATE_HTML}</div>' * 8}</div>",
        f"<article>{ARTICLE_HTML}<article>{BOILERPLATE_HTML}</article></article><div>{BOILERPLATE_HTML * 30}</div><article>{BOILERPLATE_HTML}",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Coast News. All rights reserved.</table>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>We use cookies.</div><form>{BOILERPLATE_HTML}<button>Go</button></form>",
        f"<script>var s = '</p>{BOILERPLATE_HTML}'</script><!-- {BOILERPLATE_HTML} -->{ARTICLE_HTML}<p hidden>x</p><style>p {{}}</style><a hr",
        f"<article>{ARTICLE_HTML.replace('<p>Yes', f'<div class=ad>{BOILERPLATE_HTML}</div><p>Yes')}{MENU_HTML}</article>",
        f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}<footer>{BOILERPLATE_HTML}</footer></article>",
    ],
)
def test_extracts_article_across_layouts(page, news_costs):
    assert (
        extract_page_text(page, ExtractionWeights())
        == extract_page_text(page, news_costs)
        == EXPECTED_TEXT
    )


def test_fit_logistic_minimizes_regularized_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(50, 3))
    weights = rng.uniform(0, 9, 50)
    initial_coefs = np.array([9.0, -9.0, 0.0])
    labels = features[:, 1] > 0

    def loss(coefs):
        return weights @ np.logaddexp(
            0, np.where(labels, -1, 1) * (features @ coefs)
        ) + np.sum((coefs - initial_coefs) ** 2)

    fitted_coefs = fit_logistic(features, labels, weights, initial_coefs, penalty=2)
    assert all(
        loss(fitted_coefs) < loss(fitted_coefs + delta)
        for delta in rng.normal(0, 1e-3, (100, 3))
    )


def test_weights_fitted_on_semantic_markup_generalize_to_plain_pages(table):
    training_df = table(
        PAGE_SCHEMA,
        *(
            (n, f"<article>{RECIPE_HTML}</article><aside>{BOILERPLATE_HTML}</aside>")
            for n in range(400)
        ),
    )
    weights = fit_extraction_weights(training_df, sample_pages=200)
    assert (
        extract_page_text("<div><p>Whisk<p>Fry<p>Fold</div>", ExtractionWeights())
        != "Whisk\nFry\nFold"
    )
    assert (
        extract_page_text("<div><p>Whisk<p>Fry<p>Fold</div>", weights)
        == "Whisk\nFry\nFold"
    )
    assert (
        fit_extraction_weights(training_df.repartition(3), sample_pages=200) == weights
    )


def test_fit_returns_default_weights_when_no_page_has_both_block_classes(
    table, odd_documents
):
    pages = table(
        PAGE_SCHEMA,
        (1, None),
        (2, ""),
        (3, ARTICLE_HTML),
        (None, f"<article>{ARTICLE_HTML}"),
        (3, f"<nav>{MENU_HTML}"),
    )
    assert (
        fit_extraction_weights(pages)
        == fit_extraction_weights(pages.limit(0))
        == fit_extraction_weights(odd_documents, "text")
        == ExtractionWeights()
    )


def test_short_paragraph_is_dropped_without_smoothness_weights():
    assert extract_page_text(
        ARTICLE_HTML, ExtractionWeights(adjacent=0, siblings=0)
    ) == EXPECTED_TEXT.replace("Yes\n", "")


def test_decodes_html_entities_once_and_merges_inline_elements():
    page = "<article><p> a&amp;amp;b\n&nbsp;<b>un</b>broken<br>&#x1D518; <a href=x>link</a> 1 < 2 &lt;p&gt;<p><i>open"
    assert (
        extract_page_text(page, ExtractionWeights())
        == "a&amp;b unbroken 𝔘 link 1 < 2 <p>\nopen"
    )


HTML_FRAGMENTS = "<p> </p> <li> <a href=x> </a> <td> </div> <div> <svg> </svg> <![x <!-- <? </ < > & &# ; \0 word".split()


@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\xa0", "9" * 5000]), max_size=25)
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text(
            "<main>" + "".join(fragments), ExtractionWeights()
        ).splitlines()
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(
        "<article>" + "<div><p>word." * 20_000, ExtractionWeights()
    ) == "\n".join(["word."] * 20_000)
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}<p>No" * 5000, ExtractionWeights()
        ).count(FIRST_PARAGRAPH)
        == 5000
    )


def test_extract_main_text_preserves_rows_without_shuffle(table, odd_documents):
    pages = table(
        "page_id INT, html STRING, text INT",
        (1, ARTICLE_HTML, 0),
        (1, ARTICLE_HTML, 0),
        (2, None, 0),
        (None, MENU_HTML, 0),
    )
    assert "Exchange" not in get_physical_plan(extract_main_text(pages))
    assert collect_sorted_rows(extract_main_text(pages).drop("html")) == [
        (None, ""),
        (1, EXPECTED_TEXT),
        (1, EXPECTED_TEXT),
        (2, ""),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
    edge_case_pages = odd_documents.withColumnRenamed("text", "html")
    assert_rows_preserved(extract_main_text(edge_case_pages), edge_case_pages, "text")
