import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.pages.boosting import fit_boosted_trees
from tallystar.llm.pages.dom import parse
from tallystar.llm.pages.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tallystar.llm.pages.features import Forest
from tallystar.llm.pages.layouts import practice_page
from tallystar.llm.queries import page_texts, read_table
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import prose, with_conflicting_columns

# Synthetic site templates with distinct layouts. {title} and {body} are the main text, and {n} is boilerplate.
LINKS = '<a href="/a">Home</a> <a href="/b">World news</a> <a href="/c">Contact us</a>'
SITES = {
    "semantic": """<header><a href="/">Daily</a><nav>{links}</nav></header><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{0}</aside><div class="share-bar">{links}</div></article><section id="comments">
        <h2>2 comments</h2><article><p>{1}</p></article><article><p>{2}</p></article></section></main>
        <footer><p>{3}</p></footer>""",
    "named divisions": """<div id="cookie-notice"><p>{0}</p><button>OK</button></div><div id="topMenu">{links}</div>
        <div id="wrap"><div class="sidebar"><p>{1}</p></div><div class="post-body"><h1>{title}</h1>{body}
        <div class="ad-slot">{2}</div></div><div class="comments"><div class="comment"><p>{3}</p></div></div></div>
        <div id="footer">{4}</div>""",
    "meaningless names": """<div class="x1">{links}</div><div class="x2"><div class="x3"><h1>{title}</h1>{body}</div>
        <div class="x4"><h3>Readers say</h3><div class="x5"><b>Kim</b><p>{0}</p></div><div class="x5"><b>Sam</b>
        <p>{1}</p></div></div></div><div class="x6"><p>{2}</p>{links}</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td><a href="/1">One</a><br><a href="/2">Two</a>
        <td><h2>{title}</h2>{body}<tr><td colspan=2>&copy; Somebody {links}</table>""",
    "form and hidden text": """<div role="main"><h1>{title}</h1>{body}<p style="display: none">{0}</p>
        <form><p>{1}</p><label>Mail <input></label></form></div><div role="contentinfo">{2}</div>""",
    "bare": "<h1>{title}</h1>{body}",
    "bare with a frame": "<div>{links}</div><h1>{title}</h1>{body}<hr><div>&copy; Somebody {links}</div>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(literal_frame(spark, [], "html string"))


def _extract_text_nodes(page):
    return [node.text for node in parse(page) if node.text]


def test_extracted_text_matches_article_content(spark, large_dir):
    html_by_id = dict(
        read_table(spark, large_dir, "pages").select("page_id", "html").collect()
    )
    rows = page_texts(spark, large_dir).collect()
    assert len(rows) == len(html_by_id)
    mismatches = 0
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", html_by_id[row.page_id])[1],
        )
        lines = [
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        ]
        mismatches += row.text != "\n".join(filter(None, lines))
        assert row.n_chars == len(row.text)
    assert mismatches <= len(rows) / 1000


@pytest.mark.parametrize("site", SITES)
def test_extracts_main_text_from_unseen_sites(model, site):
    pages, expected = [], []
    for seed in range(40):
        lines = [
            prose(seed, 1)[:-1],
            *(prose((seed, i), 1 + (seed + i) % 6) for i in range(2 + seed % 7)),
        ]
        boilerplate = [prose(("other", seed, i), 1 + (seed * i) % 3) for i in range(5)]
        body = "".join(f"<p>{line}</p>" for line in lines[1:])
        pages.append(
            SITES[site].format(*boilerplate, links=LINKS, title=lines[0], body=body)
        )
        expected.append("\n".join(lines))
    assert sum(map(str.__eq__, predict_main_texts(pages, model), expected)) >= 36


def test_precision_and_recall_on_held_out_layouts(model):
    pages, gold_texts = zip(*map(practice_page, range(10**6, 10**6 + 400)))
    actual, expected = (
        {
            (page_idx, line)
            for page_idx, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (predict_main_texts(pages, model), gold_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_decode_returns_highest_scoring_valid_labeling():
    forest = Forest([parse("<div><p>a<br>b</p><ul><li>c<li>d</ul></div>e")])
    num_nodes = len(forest.nodes)
    labelings = np.array(list(product([False, True], repeat=num_nodes)))
    children = np.array(
        [(forest.parent == node) & (forest.depth > 0) for node in range(num_nodes)]
    )
    valid_labelings = labelings[
        (
            ~labelings
            | labelings[:, forest.parent] & (forest.is_run | (labelings @ children.T))
        ).all(axis=1)
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, num_nodes)):
        assert np.array_equal(
            decode(forest, log_odds),
            valid_labelings[(valid_labelings @ log_odds).argmax()],
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > -0.2)
    trees = fit_boosted_trees(features[:, :5000].copy(), labels[:5000], 40, 3)
    assert (
        np.mean((trees.log_odds(features[:, 5000:].copy()) > 0) == labels[5000:]) > 0.95
    )


def test_parser_strips_markup_and_decodes_html_entities():
    page = """<title>No</title><script>x = "</p><p>no"</script><!-- <p>no --><p>A &amp;lt;\n <b>bo</b>ld&#33; 1 < 2
        <p title="a > b">Next<br/>line<svg><svg/><svg></svg><text>no</text></svg><ul><li>one<li>two</ul><style>no"""
    assert _extract_text_nodes(page) == [
        "A &lt; bold! 1 < 2",
        "Next",
        "line",
        "one",
        "two",
    ]


def test_unclosed_form_field_closes_with_parent():
    assert _extract_text_nodes(
        "<div><button><div>no</div>no</div><p>Yes<p hidden>no<p>Too"
    ) == ["Yes", "Too"]


@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <div <a <![ <! <!-- --> <svg> & &#0; ' > x".split()
        )
    )
)
def test_handles_malformed_markup(model, parts):
    page = "".join(parts)
    assert set(filter(None, predict_main_texts([page], model)[0].split("\n"))) <= set(
        _extract_text_nodes(page)
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    lines = [prose(seed, 3) for seed in range(5000)]
    long_page = "<nav>Menu</nav><article><h1>Title</h1><p>" + "<p>".join(lines)
    nested_page = "<div>" * 3000 + f"<article><h1>Title</h1><p>{lines[0]}"
    cases = [
        (None, ""),
        ("", ""),
        ("<script>", ""),
        (lines[0], lines[0]),
        (lines[0], lines[0]),
    ]
    cases += [
        (long_page, "\n".join(["Title", *lines])),
        (nested_page, f"Title\n{lines[0]}"),
    ]
    pages_df = with_conflicting_columns(
        literal_frame(spark, cases, "html string, gold string").selectExpr(
            "*", "1 AS text"
        )
    )
    assert [
        row.text == row.gold for row in extract_main_text(pages_df, model).collect()
    ] == [True] * len(cases)
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_extractor_learns_custom_layout_from_labeled_pages(spark):
    rows = [
        (
            f"<article><p>{prose(-seed, 4)}</article><footer>{prose(seed, 2)}",
            prose(seed, 2),
        )
        for seed in range(1, 200)
    ]
    pages_df = literal_frame(spark, [*rows, (None, None)], "html string, gold string")
    custom_model = fit_extractor(
        pages_df, main_text="gold", sample_pages=100, practice_pages=0, trees=20
    )
    assert predict_main_texts([page for page, _ in rows], custom_model) == [
        gold for _, gold in rows
    ]
