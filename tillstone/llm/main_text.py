"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees.

A node is ``FURNITURE`` (boilerplate) if none of the text in its subtree belongs to the article, ``CONTENT`` if all
of it does, and ``MIXED`` otherwise. Parent-child potentials let the model drop paragraphs inside a comment section
and keep very short lines inside an article. The model is trained on pages whose main text is known; a block is kept
if its marginal probability of being content exceeds 0.5.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from tillstone.llm.dom import (
    Node,
    flag_boilerplate,
    propagate_to_descendants,
    extract_node_features,
    parse_page,
)
from tillstone.llm.expressions import text_or_empty
from tillstone.llm.frames import Batches, map_batches, slice_batches, stage
from tillstone.llm.tree_crf import Forest, TreeCrf, fit_tree_crf

FURNITURE, MIXED, CONTENT = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"

TRAINING_PAGES = 400
TRAINING_PAGE_BYTES = 2**18

_SLICE_BYTES = 2**20
_LANDMARKS = {"article", "menu", "header", "footer", "aside"}


def _build_tree(nodes: list[Node]) -> Forest:
    parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
    return Forest(parents, depths, extract_node_features(nodes))


def _without_landmarks(nodes: list[Node]) -> list[Node]:
    """Return the nodes without landmark roles or class hints, as if the page used plain ``div`` elements."""
    cleared_hints = {"furniture_hint": False, "article_hint": False}
    return [
        replace(
            node, role="box" if node.role in _LANDMARKS else node.role, **cleared_hints
        )
        for node in nodes
    ]


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    blocks = set(main_text.split(BLOCK_SEPARATOR))
    content_chars = [len(node.text) * (node.text in blocks) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        content_chars[nodes[i].parent] += content_chars[i]
    char_counts = zip(content_chars, (node.chars for node in nodes), strict=True)
    return [
        FURNITURE if not n_content else CONTENT if n_content == n_total else MIXED
        for n_content, n_total in char_counts
    ]


def sample_pages(
    pages: DataFrame, count: int = TRAINING_PAGES, max_bytes: int = TRAINING_PAGE_BYTES
) -> DataFrame:
    """Sample the ``count`` pages of at most ``max_bytes`` with the smallest hashes, deduplicated by ``html``."""
    eligible_df = pages.filter(octet_length("html") <= max_bytes)
    hashed_df = eligible_df.select(
        struct("*").alias("page"), xxhash64("html").alias("hash")
    )
    sampled_hashes = hashed_df.select("hash").distinct().orderBy("hash").limit(count)
    return stage(
        hashed_df.join(broadcast(sampled_hashes), "hash")
        .dropDuplicates(["hash"])
        .select("page.*")
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and main ``text`` for pages with an ``article`` or ``main`` element, for use as weak labels."""

    def extract_article_text(html: str) -> str | None:
        nodes = parse_page(html)
        in_article = propagate_to_descendants(
            nodes, [node.role == "article" for node in nodes]
        )
        is_boilerplate = flag_boilerplate(nodes)
        blocks = [
            node.text
            for i, node in enumerate(nodes)
            if node.text and in_article[i] and not is_boilerplate[i]
        ]
        return BLOCK_SEPARATOR.join(blocks) or None

    def label_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            texts = pa.array(
                map(extract_article_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.append_column("text", texts).drop_null()

    html = make_valid_utf8(text_or_empty("html")).alias("html")
    return map_batches(pages.select(html), label_batches, "html string, text string")


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_bytes: int = TRAINING_PAGE_BYTES,
) -> TreeCrf:
    """Fit a model on the ``html`` and main ``text`` of up to ``max_pages`` pages, each at most ``max_bytes``.

    Each page is augmented with a copy stripped of landmarks and class names, so the model generalizes to pages that
    have none. Rows with a null are ignored. With no training data, the model extracts no text from any page.
    """
    valid_df = labelled_df.select(
        *[make_valid_utf8(name).alias(name) for name in ("html", "text")]
    ).dropna()
    trees = [_build_tree(parse_page(""))]
    labels = [FURNITURE]
    for html, main_text in sorted(
        sample_pages(valid_df, max_pages, max_bytes).collect()
    ):
        nodes = parse_page(html)
        trees += [_build_tree(nodes), _build_tree(_without_landmarks(nodes))]
        labels += 2 * _label_nodes(nodes, main_text)
    return fit_tree_crf(Forest.of(trees), np.array(labels), len(STATES))


def extract_page_texts(pages: list[str], model: TreeCrf) -> list[str]:
    """Extract the main text of each page in a small in-memory batch."""
    parsed_pages = [parse_page(html) for html in pages]
    is_content = iter(
        model.marginals(Forest.of([_build_tree(nodes) for nodes in parsed_pages]))[0][
            :, CONTENT
        ]
        > 0.5
    )
    return [
        BLOCK_SEPARATOR.join(
            [node.text for node in nodes if next(is_content) and node.text]
        )
        for nodes in parsed_pages
    ]


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    page order with a blank line. A block whose marginal is exactly 0.5 is dropped. A page that is null, empty or has
    no article yields an empty string. Pages are never truncated by length or depth, duplicate rows and null ids or
    URLs are processed normally, other columns are ignored, and empty input returns an empty result.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            texts = pa.array(
                extract_page_texts(batch["html"].to_pylist(), model), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html = make_valid_utf8(text_or_empty("html")).alias("html")
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html
    )
    return map_batches(input_df, extract, "page_id long, url string, text string")
