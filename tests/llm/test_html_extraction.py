"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from civicpress.llm import html_extraction, queries
from civicpress.llm.chain_crf import Chains, CRFModel
from civicpress.llm.html_blocks import parse_leaf_blocks
from civicpress.llm.html_layouts import render_random_layout
from tests.llm.support import (
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)

ONE, TWO, OTHER = (generate_text(seed, 60) + "." for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><ul><li>Yes.</li></ul><p>{TWO}</p>"
EXPECTED_MAIN_TEXT = f"Title\n{ONE}\nPart\nYes.\n{TWO}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Shop</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<section id=comments><article><p>{OTHER}<p>{OTHER}<p>{OTHER}</article></section></main>"
    f"<aside><p>{OTHER}</aside><footer>&copy; Site</footer>",
    f"<div class='cookieBanner'><p>We use cookies.</p></div><div id=menu>{NAV_LINKS_HTML}</div>"
    f"<div class=post-content>{BODY_HTML}<div class='ad slot'>Buy now.</div></div>"
    f"<div class=comment><div class=comment-content><p>{OTHER}</p></div></div>",
    f"<body class=has-sidebar><form><div>{NAV_LINKS_HTML}</div><article>{BODY_HTML}"
    f"<form><p>Get our letter.</p><button>Go</button></form></article></form>",
    f"<div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div>&copy; Site <a href='/t'>Terms</a></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}</table><div><a href='/c'>Contact</a></div>",
    BODY_HTML,
]


def pages(spark, html_sources):
    rows = [
        (i, f"https://example.org/{i}" if i else None, page)
        for i, page in enumerate(html_sources)
    ]
    return create_df(spark, rows, "page_id long, url string, html string")


def extract_texts(spark, html_sources, model):
    rows_by_id = collect_by_id(
        html_extraction.extract(pages(spark, html_sources), model), "page_id"
    )
    return [rows_by_id[i].text for i in range(len(html_sources))]


@pytest.fixture(scope="module")
def field(spark, sample_dir):
    training_pages = html_extraction.sample_training_pages(
        queries.read_table(spark, sample_dir, "pages")
    )
    return html_extraction.train(html_extraction.label_by_markup(training_pages))


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a <b>b<i>c</i>\n d<br>e<p>f</p>g", ["a bc d e", "f", "g"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#x1F642;&nbsp;x &no; 1 < 2",
            ["<b> &amp; é🙂 x &no; 1 < 2"],
        ),
        ("<title>t</title><script>'</p>'</SCRIPT >a<!-- <p>b -->c<style>p{}", ["ac"]),
        ("<a title='1 > 0' href=x>a</a></div></b><img alt=\">\">b<!-- open", ["ab"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><svg/>e",
            ["ce"],
        ),
        ("<![odd[x]]><?xml?>a<div class='b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_leaf_blocks_from_malformed_html(source, expected):
    assert [block.text for block in parse_leaf_blocks(source)[0]] == expected


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = CRFModel(rng.normal(size=9), rng.normal(size=(3, 2, 2)))
    features = rng.integers(0, 9, 24)
    offsets = np.array([0, 6, 6, 7, 12])
    chains = Chains(features, np.arange(13) * 2, rng.integers(0, 3, 12), offsets)
    best_labels, (node_marginals, _) = model.viterbi(chains), model.marginals(
        chains, chains.steps()
    )
    for start, stop in [(0, 6), (6, 7), (7, 12)]:
        paths = np.array(list(product([0, 1], repeat=stop - start)))
        transition_scores = model.transitions[
            chains.relations[start + 1 : stop], paths[:, :-1], paths[:, 1:]
        ]
        path_weights = np.exp(
            paths @ model.emissions(chains)[start:stop, 1]
            + transition_scores.sum(axis=1)
        )
        assert best_labels[start:stop].tolist() == paths[path_weights.argmax()].tolist()
        assert node_marginals[start:stop] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )


def test_extracts_main_text_from_handwritten_layouts(spark, field):
    assert extract_texts(spark, LAYOUTS, field) == [EXPECTED_MAIN_TEXT] * len(LAYOUTS)


def test_accuracy_on_unseen_articles_in_unseen_layouts(spark, field):
    articles = [
        [generate_text(9 * i + n, n * n + 2) + "." for n in (1, 7, 0, 9, 4, 8)]
        for i in range(200)
    ]
    extracted = extract_texts(
        spark,
        [render_random_layout(lines, f"unseen {lines[0]}") for lines in articles],
        field,
    )
    assert (
        np.mean([text == "\n".join(lines) for text, lines in zip(extracted, articles)])
        >= 0.95
    )


def test_edge_case_and_large_pages(spark, field):
    paragraphs = [f"Paragraph number {i}." for i in range(20_000)]
    large_page = "<article><p>" + "<p>".join(paragraphs)
    nested_page = "<article>" + "<div>" * 20_000 + ONE
    extracted = extract_texts(
        spark,
        [
            None,
            "",
            "<html>",
            f"<nav>{NAV_LINKS_HTML}</nav>",
            ONE,
            large_page,
            nested_page,
        ],
        field,
    )
    assert extracted == ["", "", "", "", ONE, "\n".join(paragraphs), ONE]


def test_duplicate_rows_conflicting_columns_and_empty_input(spark):
    empty_df = pages(spark, [])
    model = html_extraction.train(
        html_extraction.label_by_markup(empty_df), other_layouts=200
    )
    assert html_extraction.extract(empty_df, model).isEmpty()
    page_df = with_conflicting_columns(pages(spark, LAYOUTS[:1]), "text n_blocks")
    rows = html_extraction.extract(page_df.union(page_df), model).collect()
    assert [row[:3] for row in rows] == [(0, None, EXPECTED_MAIN_TEXT)] * 2


def test_extracts_article_text_from_sample_pages(spark, tiny_dir):
    rows_by_id = collect_by_id(queries.page_main_texts(spark, tiny_dir), "page_id")
    for page in queries.read_table(spark, tiny_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert rows_by_id[page.page_id][1:4] == (page.url, expected, len(expected))
