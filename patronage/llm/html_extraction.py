"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node is a wrapper around the article, article content, or boilerplate such as menus, adverts and comments. The
model learns feature weights and parent-child state transitions from labelled pages. A text node is kept if its
marginal probability of being article content exceeds 0.5.
"""

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.dom import TEXT_NODE, AttributeHint, DomForest
from patronage.llm.frames import valid_utf8_text
from patronage.llm.texts import run_starts, rebatch_by_bytes
from patronage.llm.tree_model import TreeModel, Trees

_FRAME, _ARTICLE, _FURNITURE = _STATES = range(3)
_BOILERPLATE_TAGS = "nav menu aside header footer form dialog button label".split()
# Tags in the same group share weights. Unlisted tags default to the first group.
_TAG_GROUPS = f"""div, {TEXT_NODE}, html, article, main, section, p, h1, h2 h3 h4 h5 h6, ul ol dl, li dt dd, blockquote pre,
    table thead tbody tfoot tr, td th caption, figure figcaption, nav menu, aside dialog, header, footer, form,
    button label""".split(
    ","
)
_TAG_GROUP_IDS = {
    tag: group_id for group_id, group in enumerate(_TAG_GROUPS) for tag in group.split()
}
# Phrases commonly found in boilerplate notices.
_NOTICE_PATTERN = re.compile(
    "cookie|rights reserved|advertis|sponsored|subscribe|sign in|sign up|log in|comments|says:"
)
_FEATURES, _VALUES_PER_FEATURE = 16, 32
_PAGES_PER_STEP = 50


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 1 << 17
) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages of at most ``max_page_bytes`` each, using a hash of ``html``."""
    modulus = pages.count() // (2 * max_pages) + 1
    html_hash = F.xxhash64("html")
    sampled = pages.filter(
        (F.octet_length("html") <= max_page_bytes)
        & (F.pmod(html_hash, F.lit(modulus)) == 0)
    )
    return sampled.dropDuplicates(["html"]).orderBy(html_hash).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Auto-label pages with exactly one ``article`` outside boilerplate, returning their ``html`` and main ``text``.

    Each page is also emitted with its layout tags replaced by plain ``div`` tags without attributes. Otherwise the
    model would learn only the markup that produced the labels.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            forest = DomForest(batch["html"].to_pylist())
            outside_boilerplate = forest.enclosing(_is_marked_boilerplate(forest)) == 0
            is_article = forest.has_tag("article") & outside_boilerplate
            texts = _build_page_texts(
                forest, outside_boilerplate & (forest.enclosing(is_article) > 0)
            )
            yield batch.append_column("text", texts).filter(
                np.bincount(forest.pages, is_article) == 1
            )

    labelled = pages.select(valid_utf8_text("html").alias("html")).mapInArrow(
        label_batches, "html string, text string"
    )
    stripped_html = F.regexp_replace(
        "html",
        r"(?i)<(/?)(div|article|main|section|nav|aside|header|footer)\b[^<>]*",
        "<$1div",
    )
    return labelled.withColumn("html", F.explode(F.array("html", stripped_html)))


def fit_extractor(labelled: DataFrame, max_pages: int = 1500) -> TreeModel:
    """Train on a ``sample_pages`` sample of rows with ``html`` and main ``text`` (one block per line).

    Nulls are treated as empty strings. A model trained on no pages extracts no text.
    """
    sample = sample_pages(
        labelled.select(
            valid_utf8_text("html").alias("html"), valid_utf8_text().alias("text")
        ),
        max_pages,
    )
    batches = []
    for rows in batched(sample.collect(), _PAGES_PER_STEP):
        forest = DomForest(row["html"] for row in rows)
        batches.append(
            (
                _describe(forest),
                _label_node_states(forest, [row["text"] for row in rows]),
            )
        )
    num_states = len(_STATES)
    model = TreeModel(
        np.zeros((_FEATURES * _VALUES_PER_FEATURE, num_states)),
        np.zeros((2, num_states, num_states)),
    )
    model.fit(batches)
    return model


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Each row is processed in full and independently, so duplicate rows are preserved. Null and empty
    pages produce empty text, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text(markup: pa.Array) -> pa.Array:
        forests = (
            DomForest(batch["html"].to_pylist())
            for batch in rebatch_by_bytes([pa.record_batch({"html": markup})], "html")
        )
        return pa.concat_arrays(
            [
                _build_page_texts(
                    forest, model.marginals(_describe(forest))[0][:, _ARTICLE] > 0.5
                )
                for forest in forests
            ]
        )

    return pages.withColumn("text", extract_text(valid_utf8_text("html"))).drop("html")


def _build_page_texts(forest: DomForest, mask: np.ndarray) -> pa.Array:
    return pa.array(
        ["\n".join(lines.values()) for lines in forest.lines(mask)], pa.string()
    )


def _is_marked_boilerplate(forest: DomForest) -> np.ndarray:
    """Flag elements whose tag or attributes indicate boilerplate, except headers and wrappers of a marked article."""
    has_title = forest.total(forest.has_tag("h1")) > 0
    has_content_tag = forest.has_tag("article", "main")
    is_article_header = (forest.enclosing(has_content_tag) > 0) & (
        has_title | forest.has_tag("header")
    )
    is_wrapper = forest.total(forest.has_tag("main") | has_content_tag & has_title) > 0
    return (
        (forest.has_tag(*_BOILERPLATE_TAGS) | (forest.cues >= AttributeHint.FURNITURE))
        & ~is_article_header
        & ~is_wrapper
    )


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return, for each node, the index of the highest-scoring node on its page. Ties go to the first."""
    best = np.flatnonzero(
        scores == np.maximum.reduceat(scores, run_starts(forest.pages))[forest.pages]
    )
    return best[run_starts(forest.pages[best])][forest.pages]


def _relative_position(forest: DomForest, landmark: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to its page's landmark node as one of ten categories."""
    node = np.arange(len(landmark))
    parent = forest.parents[landmark]
    is_after = node > landmark
    is_sibling = forest.parents == parent
    conditions = [
        node == landmark,
        ~is_after & (landmark < forest.ends),
        forest.parents == landmark,
    ]
    conditions.append(is_after & (node < forest.ends[landmark]))
    in_parent_subtree = (parent < node) & (node < forest.ends[parent])
    return np.select(
        [*conditions, is_sibling, in_parent_subtree],
        [0, 1, 2, 3, 4 + is_after, 6 + is_after],
        8 + is_after,
    )


def _find_landmarks(
    forest: DomForest, boilerplate_depth: np.ndarray, content_depth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per node, its page's most likely title and core (the element whose own paragraphs score highest)."""
    # Downweight text for each enclosing boilerplate element, and upweight it inside elements marked as content.
    has_content_hint = forest.enclosing(forest.cues == AttributeHint.CONTENT) > 0
    weights = 0.02 ** np.minimum(boilerplate_depth, 4) * (
        1 + 9 * (content_depth > 0) + 2 * has_content_hint
    )
    is_h1 = forest.has_tag("h1")
    title = _argmax_per_page(
        forest, is_h1 * weights * np.minimum(forest.total(forest.chars), 60)
    )
    near_title = np.isin(_relative_position(forest, title), (5, 7)) | (
        np.arange(len(title)) == forest.parents[title]
    )
    is_paragraph = forest.ends[forest.parents] - forest.parents == 2
    containers = np.where(is_paragraph, forest.parents[forest.parents], forest.parents)
    text_scores = (
        (forest.chars - forest.link_chars)
        * weights
        * (1 + 3 * forest.has_tag("p", "h1")[forest.parents])
    )
    return title, _argmax_per_page(
        forest,
        np.bincount(containers, text_scores, len(title))
        * (1 + 2 * (is_h1[title] & near_title)),
    )


def _encode_text_features(forest: DomForest) -> np.ndarray:
    """Encode elements as 0 and text as 1, plus 1 if it ends a sentence, plus 2 for a notice or 4 for a copyright sign."""
    text_features = np.zeros(len(forest.tags), np.int64)
    for leaf, text in forest.texts.items():
        short_text = text.lower() if len(text) < 300 else ""
        notice_type = (
            2 if "©" in short_text else bool(_NOTICE_PATTERN.search(short_text))
        )
        text_features[leaf] = (
            1 + text.rstrip().endswith((".", "!", "?")) + 2 * notice_type
        )
    return text_features


def _describe(forest: DomForest) -> Trees:
    is_leaf = forest.has_tag(TEXT_NODE)
    is_boilerplate = _is_marked_boilerplate(forest)
    text_features = _encode_text_features(forest)
    boilerplate_depth = forest.enclosing(is_boilerplate)
    content_depth = forest.enclosing(forest.has_tag("article", "main"))
    title, core = _find_landmarks(forest, boilerplate_depth, content_depth)
    core_relation = _relative_position(forest, core)
    title_relation = np.where(
        forest.has_tag("h1")[title], _relative_position(forest, title), 10
    )
    contains_core = core_relation < 2
    in_boilerplate = boilerplate_depth > boilerplate_depth[core]
    chars = forest.total(forest.chars)
    non_link_chars = forest.chars - forest.link_chars
    link_density_bin = np.digitize(
        forest.total(forest.link_chars) / np.maximum(chars, 1), [1e-9, 0.2, 0.5, 0.8]
    )
    _, sibling_group, group_sizes = np.unique(
        forest.parents * len(is_leaf) + forest.looks,
        return_inverse=True,
        return_counts=True,
    )
    leaf_counts = np.minimum(forest.total(is_leaf), 3)
    has_paragraph = forest.total(forest.has_tag("p")) > 0

    def bin_page_fraction(values: np.ndarray) -> np.ndarray:
        page_totals = np.maximum(np.bincount(forest.pages, values), 1)[forest.pages]
        return np.digitize(
            forest.total(values) / page_totals, [1e-9, 0.05, 0.25, 0.5, 0.8, 0.999]
        )

    features = {
        "tag": np.array([_TAG_GROUP_IDS.get(tag, 0) for tag in forest.tags]),
        "names": forest.cues + 5 * contains_core,
        "length": np.minimum(np.log2(chars + 1), 11).astype(np.int64) + 12 * is_leaf,
        "link density": link_density_bin + 5 * leaf_counts,
        "share of all prose": bin_page_fraction(non_link_chars),
        "share of prose outside furniture": bin_page_fraction(
            non_link_chars * ~in_boilerplate
        )
        + 7 * (leaf_counts > 1),
        "place from the title": title_relation + 11 * in_boilerplate[title],
        "place from the core": core_relation + 10 * (leaf_counts > 1),
        "furniture": is_boilerplate
        + 2 * contains_core
        + 4 * (title_relation < 2)
        + 8 * in_boilerplate
        + 16 * (boilerplate_depth[core] > 0),
        "wording": text_features
        + 7 * np.minimum(forest.total(text_features > 2), 2) * ~contains_core,
        "controls": (forest.total(forest.has_tag("form", "button", "label")) > 0)
        + 2 * contains_core,
        "like its siblings": np.minimum(group_sizes[sibling_group], 3)
        + 4 * leaf_counts
        + 16 * is_leaf,
        "like the core": (forest.looks == forest.looks[core])
        + 2 * (forest.depths == forest.depths[core]),
        "claims": np.sign(content_depth - content_depth[core])
        + 1
        + 3 * (content_depth > 0)
        + 6 * contains_core,
        "paragraphs": forest.has_tag("div")
        + 2 * has_paragraph
        + 4 * has_paragraph[core]
        + 8 * (leaf_counts > 1),
        "end of the page": (
            forest.ends == forest.ends[run_starts(forest.pages)][forest.pages]
        )
        + 2 * text_features,
    }
    feature_ids = np.column_stack(
        list(features.values())
    ) + _VALUES_PER_FEATURE * np.arange(_FEATURES)
    return Trees(forest.parents, forest.depths, is_leaf.astype(np.int64), feature_ids)


def _label_node_states(forest: DomForest, texts: list[str]) -> np.ndarray:
    """Label each node's state. The article spans from the main text's lowest common ancestor down to its leaves."""
    is_leaf = forest.has_tag(TEXT_NODE)
    lines = forest.lines(is_leaf)
    target_lines = [set(text.split("\n")) for text in texts]
    is_main_text = np.zeros(len(is_leaf), bool)
    for node in forest.texts:
        is_main_text[node] = (
            lines[forest.pages[node]].get(forest.blocks[node])
            in target_lines[forest.pages[node]]
        )
    main_counts = forest.total(is_main_text)
    is_common_ancestor = (
        (main_counts > 0)
        & (main_counts == np.bincount(forest.pages, is_main_text)[forest.pages])
        & ~is_leaf
        & (forest.depths > 0)
    )
    states = np.where(main_counts > 0, _ARTICLE, _FURNITURE)
    states[forest.parents[is_common_ancestor]] = _FRAME
    return states
