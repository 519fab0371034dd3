"""Test CRF message passing against brute-force enumeration, and main text extraction on held-out synthetic pages."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import count_row_values, generate_text
from tillstone.llm.dom import parse_page
from tillstone.llm.main_text import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    extract_page_texts,
)
from tillstone.llm.tree_crf import Forest, TreeCrf
from tillstone.workspace import create_literal_table


def page(seed: int, num_blocks: int | None = None) -> tuple[str, str]:
    """Generate an HTML page and its expected main text."""
    lengths = [
        3 + (seed + 7 * i) % 50 * bool(i) for i in range(num_blocks or 3 + seed % 5)
    ]
    title, *paragraphs = [
        generate_text(100 * seed + i, length) for i, length in enumerate(lengths)
    ]
    menu = "".join(
        f'<li><a href="/">{word}</a>' for word in generate_text(-seed, 5).split()
    )
    comments = (
        f'<section class="comments"><div><p>{generate_text(seed + 70_000, 40)}</p></div></section>'
        * (seed % 2)
    )
    article = f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
    advert = f'<div class="ad">{generate_text(seed + 80_000, 9)}</div>'
    html = f"<nav><ul>{menu}</ul></nav>{advert}{article}{comments}<footer>&copy; x</footer>"
    return html, "\n\n".join([title, *paragraphs])


def make_pages_df(spark, rows):
    df = create_literal_table(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    return df.withColumns({name: lit(1) for name in ("text", "page", "hash")})


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, "", page(seed)[0]) for seed in range(1, 40)] + [(None, None, None)]
    return fit_extractor(label_by_markup(make_pages_df(spark, rows)))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><p> a &amp;\n b&#233;<!-- c --></p>",
            ["a & bé"],
        ),
        ("<p><b>un<i>closed<br>line<p>next", ["unclosed line", "next"]),
        (
            "<div>before<p>inside</p>after</div></span></div>tail &lt",
            ["before", "inside", "after", "tail <"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<p>a<span hidden>b</span><button>c</button><![if x]>d", ["ad"]),
        ('<div style="display: none"><p>e</div>f<a href="', ["f"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a�b"], id="endless reference"),
    ],
)
def test_parsed_blocks_match_browser_rendering(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    forest = Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1]), rng.normal(size=(7, 4)))
    crf = TreeCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    nodes = np.arange(7)
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edge_states = states[parents[parents >= 0]], states[parents >= 0]
        weight = np.exp(
            (forest.features @ crf.weights)[nodes, states].sum()
            + crf.couplings[edge_states].sum()
        )
        node_beliefs[nodes, states] += weight
        np.add.at(edge_beliefs, edge_states, weight)
    for actual, expected in zip(
        crf.marginals(forest), (node_beliefs, edge_beliefs), strict=True
    ):
        assert actual == pytest.approx(expected / node_beliefs[0].sum())


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, model):
    cases = [(seed, "u", *page(seed)) for seed in range(100, 130)] + [
        (None, None, *page(7))
    ] * 2
    cases += [
        (1, "u", None, ""),
        (2, "u", "", ""),
        (3, "u", "<nav><a>only</a></nav>", ""),
        (4, "u", *page(9, 3000)),
    ]
    cases += [(5, "u", "<div>" * 5000, "")]
    extracted_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), model
    )
    assert count_row_values(extracted_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_extracts_main_text_without_semantic_tags_or_class_names(model):
    pages, texts = map(list, zip(*map(page, range(200, 240)), strict=True))
    for old, new in [
        *((f"{tag}>", "div>") for tag in ("article", "nav", "footer")),
        ("class=", "data-x="),
    ]:
        pages = [html.replace(old, new) for html in pages]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                extract_page_texts(pages, model), texts, strict=True
            )
        )
        >= 38
    )


def test_empty_input_returns_empty_model_and_no_rows(spark):
    empty_model = fit_extractor(label_by_markup(make_pages_df(spark, [])))
    assert extract_page_texts([page(1)[0]], empty_model) == [""]
    assert extract_main_text(make_pages_df(spark, []), empty_model).collect() == []
