from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import dom
from tallyhouse.llm.boosting import BoostedTrees, BoostingSettings
from tallyhouse.llm.html_extraction import (
    decode,
    extract_main_text,
    page_texts,
    train_extractor,
)
from tallyhouse.llm.labelled_pages import (
    generate_labelled_page,
    generate_labelled_pages,
)
from tallyhouse.llm.node_features import extract_features, has_main_text
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpora import with_edge_case_columns

# Hand-written pages with layouts that differ from the generated training pages.
ARTICLE_TEXT = (
    "The harbour reopened on Monday after three weeks of repairs to the northern pier."
)
PAGES = {
    f"""<!doctype html><title>Port news</title><body class="single has-sidebar">
    <div id="cookieConsent"><p>We use cookies to improve your visit.</p><button>OK</button></div>
    <header><a href="/">Port News</a>
    <nav><a href="/a">Local</a> <a href="/b">Sport</a></nav></header>
    <main><article><h1>Harbour   reopens</h1><p>{ARTICLE_TEXT}<div class="ad-slot">Buy boots today</div>
    <p>Fish &amp; chips cost &#163;4, <a href="/x" title="a > b">un<b>changed</b></a>.<br>Enjoy.
    <script>document.write("<p>no</p>")</script><ul><li>Ferries<li>Tugs</ul></article>
    <section id="comments"><article><p>{ARTICLE_TEXT * 4}</p></article></section></main>
    <aside><h3>Most read</h3><p>{ARTICLE_TEXT}</p></aside><form><label>Email</label><input></form>
    <footer>&copy; Port News""": f"Harbour reopens {ARTICLE_TEXT} Fish & chips cost £4, unchanged. Enjoy. "
    "Ferries Tugs",
    f"""<DIV ID=top><a href=/>Home</a></DIV><div class='postBody'><h2>Pier</h2><p>{ARTICLE_TEXT}</p>
    <p hidden>Secret</p><table><tr><td>a<td>b</table><!-- <p>old</p> --></div>
    <div class="sidebar">{ARTICLE_TEXT}</div><div id=footer>Imprint</div>""": f"Pier {ARTICLE_TEXT} a b",
    f"<article>{f'<p>{ARTICLE_TEXT}' * 5000}</article>": " ".join(
        [ARTICLE_TEXT] * 5000
    ),
    f"<p>{ARTICLE_TEXT} 1 < 2</p>": f"{ARTICLE_TEXT} 1 < 2",
    '<nav><a href="/">Home</a></nav>': "",
    "": "",
    None: "",
}
MARKUP_TOKENS = "<p> </p> <div> </div> <b> </b> <li> <a> </a> <head> <br> <!-- < > <script> &amp x".split()


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_labelled_pages(spark))


def extract_all_text(html: str) -> str:
    nodes = dom.parse([html])
    return next(page_texts(nodes, [True] * len(nodes.parents)))


def test_extracts_main_text_from_hand_written_pages(spark, model):
    pages_df = create_local_df(spark, [(html,) for html in [*PAGES] * 2], "html string")
    rows = extract_main_text(with_edge_case_columns(pages_df, "text"), model).collect()
    assert [(row.text, row.row) for row in rows] == [
        (text, "row") for text in PAGES.values()
    ] * 2


def test_held_out_pages_are_extracted_accurately(model):
    nodes = dom.parse([generate_labelled_page(f"held out {i}") for i in range(400)])
    predicted = np.array(decode(nodes.parents, model.log_odds(extract_features(nodes))))
    expected = has_main_text(nodes)
    char_counts = np.array([len(text) for text in nodes.texts])
    assert (
        char_counts[predicted & expected].sum()
        > 0.97 * char_counts[predicted | expected].sum()
    )


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_selection_under_ancestor_constraint(tree):
    parents = [draw % (node + 1) for node, (draw, _) in enumerate(tree)]
    scores = np.array([score for _, score in tree], float)
    masks = map(list, product([False, True], repeat=len(tree)))
    valid_masks = [
        m
        for m in masks
        if all(m[parent] >= selected for selected, parent in zip(m, parents))
    ]
    assert decode(parents, scores) in valid_masks
    assert scores[decode(parents, scores)].sum() == max(
        scores[m].sum() for m in valid_masks
    )


@given(
    st.lists(
        st.sampled_from([*MARKUP_TOKENS, '<span class="ad">', "</span>", " "]),
        max_size=30,
    )
)
@settings(deadline=None)
def test_arbitrary_markup_parses_to_valid_tree(tokens):
    nodes = dom.parse(["".join(tokens)] * 2)
    for node, parent in enumerate(nodes.parents):
        assert parent <= node < nodes.ends[node] <= nodes.ends[parent]
    assert np.isfinite(extract_features(nodes)).all()


def test_parser_handles_pathological_html():
    assert extract_all_text("<div>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert extract_all_text("before<a href='" + "<" * 200_000) == "before"
    assert extract_all_text("&#" + "9" * 5000 + ";x") == "\ufffdx"


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (5, 6000)).astype(np.float32)
    labels = (features[0] > 3) ^ (features[1] > 6)
    model = BoostedTrees.fit(
        features[:, :4000], labels[:4000], BoostingSettings(feature_share=1)
    )
    assert np.array_equal(model.log_odds(features[:, 4000:]) > 0, labels[4000:])


def test_training_requires_labelled_main_content(spark):
    with pytest.raises(ValueError, match="data-main"):
        train_extractor(
            create_local_df(spark, [("<p>plain</p>",), (None,)], "html string")
        )
