"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import random
from itertools import product

import numpy as np
import pytest

from patronage.llm.dom import AttributeHint, DomForest
from patronage.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from patronage.llm.tree_model import TreeModel, Trees
from tests.llm.corpus import (
    collect_by_id,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)
from tests.support import rows


def page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *body = lines = [
        generate_text(seed + 7 * i, rng.randint(5, 60))
        for i in range(paragraphs or rng.randint(3, 9))
    ]
    container_tag, menu_tag = ("article", "nav") if seed % 2 else ("div", "div")
    menu = "".join(f"<li><a href=/>{generate_text(seed - i, 1)}</a>" for i in range(5))
    advert = f'<div class="ad-slot">{generate_text(-seed - 1, 20)}</div>' * rng.randint(
        0, 1
    )
    comments = "".join(
        f"<div><b>ka</b><p>{generate_text(-seed - i, 50, 'bb')}</div>"
        for i in range(rng.randint(0, 4))
    )
    article = f"<{container_tag}><h1>{title}</h1>{advert}<p>{'<p>'.join(body)}</{container_tag}>"
    return (
        f"<{menu_tag}><ul>{menu}</ul></{menu_tag}>{article}<div id=userComments>{comments}</div>",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    pages, texts = zip(*map(page, range(120)), strict=True)
    return fit_extractor(make_docs_df(spark, [*texts, None], html=[*pages, None]))


def test_message_passing_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5])
    trees = Trees(
        parents,
        np.array([0, 1, 2, 2, 1, 0]),
        rng.integers(0, 2, 6),
        rng.integers(0, 5, (6, 2)),
    )
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_scores = model.of_links[trees.links, states[parents], states][
            trees.depths > 0
        ]
        expected[range(6), states] += np.exp(
            model.of_features[trees.features, states[:, None]].sum() + edge_scores.sum()
        )
    assert model.marginals(trees)[0] == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a&amp;b &#233;&lt;i&gt;\n <b>c</b>d<br>e<P>1 < 2",
            ["a&b é<i> cd e", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<div>a<p>b</div>c</span></p><ul><li>d<li>e</ul><svg/><table><tr><td>f<td>g<tr><td>h",
            [*"abcdefgh"],
        ),
        ("<p>a <button>b</button> <button>c</button><p class='", ["a b c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parses_text_blocks_from_arbitrary_markup(markup, lines):
    forest = DomForest(["", markup])
    assert [
        list(page_lines.values()) for page_lines in forest.lines(forest.depths >= 0)
    ] == [[], lines]


@pytest.mark.parametrize(
    ("attributes", "cue"),
    [
        ('id="x" hidden', AttributeHint.HIDDEN),
        ('class="wide hidden"', AttributeHint.HIDDEN),
        ('title="a hidden gem" class="shadow"', AttributeHint.NONE),
        ('class="content has-sidebar"', AttributeHint.CONTENT),
        ("id=topAdSlot", AttributeHint.FURNITURE),
        ('class="comment-body"', AttributeHint.BOTH),
    ],
)
def test_attribute_hints_match_whole_words(attributes, cue):
    assert DomForest([f"<div {attributes}>"]).cues[1] == cue


def test_extracts_article_from_unseen_pages_regardless_of_length(spark, model):
    pages, texts = zip(
        *map(page, range(500, 600)), page(601, paragraphs=3000), strict=True
    )
    results = collect_by_id(
        extract_main_text(make_docs_df(spark, ["stale"] * 101, html=list(pages)), model)
    )
    assert (
        sum(results[doc_id]["text"] == text for doc_id, text in enumerate(texts)) >= 99
    )
    assert results[100]["text"] == texts[100]


def test_labels_are_derived_from_semantic_markup(spark):
    pages_df = make_docs_df(spark, [None] * 3, html=[page(1)[0], page(2)[0], None])
    (stripped_html, stripped_text), original_row = rows(label_by_markup(pages_df))
    assert original_row == page(1) and stripped_text == page(1)[1]
    assert "article" not in stripped_html and "Comments" not in stripped_html


def test_extraction_preserves_edge_case_columns_and_handles_empty_inputs(spark, model):
    pages_df = make_edge_case_df(spark).selectExpr("*", "text AS html")
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns[:-1]
    assert collect_sorted_ids(
        extracted_df.filter("text IS NOT NULL")
    ) == collect_sorted_ids(pages_df)
    assert collect_sorted_ids(
        extracted_df.filter("doc_id IN (3, 4) AND text = ''")
    ) == [3, 4]
    empty_df = make_docs_df(spark, [], html=[])
    assert extract_main_text(empty_df, model).count() == 0
    assert (
        extract_main_text(pages_df, fit_extractor(empty_df))
        .filter("text != ''")
        .count()
        == 0
    )
