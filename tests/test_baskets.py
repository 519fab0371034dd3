"""Tests for market basket analysis against brute-force results."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_invoice_line, purchases, collect_tuples
from tillstone.operators import baskets
from tillstone.operators.components import connected_components
from tillstone.workspace import create_literal_table


def random_baskets() -> list[list[str]]:
    rng = random.Random(5)
    codes = [f"P{index}" for index in range(14)]
    return [
        rng.choices(codes, range(1, 15), k=rng.choice([1, 2, 3, 5, 8, 20]))
        for _ in range(120)
    ]


def make_basket_lines(spark, transactions):
    lines = [
        make_invoice_line(invoice=str(n), stock_code=code)
        for n, codes in enumerate(transactions)
        for code in codes
    ]
    return purchases(spark, lines)


def count_frequent_itemsets(transactions, sizes, min_support_count) -> dict[tuple, int]:
    deduplicated = [sorted(set(codes)) for codes in transactions]
    counts = Counter(
        itemset
        for codes in deduplicated
        for size in sizes
        for itemset in combinations(codes, size)
    )
    return {
        itemset: count
        for itemset, count in counts.items()
        if count >= min_support_count
    }


def test_product_link_requires_five_percent_confidence_in_both_directions(spark):
    transactions = (
        [["A", "B"], ["B", "C"], ["X", "Y"]] * 3
        + [["A"]] * 54
        + [["X"]] * 58
        + [["alone"]]
    )
    groups = baskets.product_groups(make_basket_lines(spark, transactions))
    assert collect_tuples(groups) == [(code, "A", 3) for code in "ABC"] + [
        (code, code, 1) for code in ("X", "Y", "alone")
    ]


def test_connected_components_resolves_long_chains_across_partitions(spark):
    nodes = random.Random(1).sample(range(400), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [
        edge for chain in chains for edge in zip(chain, chain[1:], strict=False)
    ] + [(500, 500)]
    components = connected_components(
        create_literal_table(spark, edges, "a int, b int").repartition(8)
    )
    assert collect_tuples(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
