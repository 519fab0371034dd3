"""Market basket analysis: product pairs, groups and bundles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    try_divide,
)

from tillstone.operators.components import connected_components
from tillstone.operators.cooccurrence import (
    Baskets,
    Support,
    basket_lines,
    collect_baskets,
    shared_baskets,
    stripes_of,
)
from tillstone.operators.joins import skew_safe_join, fits_broadcast
from tillstone.workspace import materialize, materialize_table

PAIR_SUPPORT = Support(5, one_in=10_000)
BUNDLE_SUPPORT = Support(10, one_in=1_000)
LINK_SUPPORT = Support(3)

# Linked products have a Jaccard similarity of at least 1 / LINK_ONE_IN over their baskets.
LINK_ONE_IN = 20


def product_pairs(lines: DataFrame, support: Support = PAIR_SUPPORT) -> DataFrame:
    """Return frequently co-purchased product pairs, with confidence in both directions and lift."""
    baskets = collect_baskets(lines, support)
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("baskets", "baskets_a", "baskets_b")
    )
    return shared_baskets(baskets).select(
        "stock_code_a",
        "stock_code_b",
        "baskets",
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * baskets.count / (count_a * count_b)).alias("lift"),
    )


def product_groups(lines: DataFrame) -> DataFrame:
    """Group linked products into connected components, each labelled with its smallest stock code."""
    baskets = collect_baskets(lines, LINK_SUPPORT)
    edges = shared_baskets(baskets, LINK_ONE_IN).select("item_a", "item_b")
    codes = baskets.products.select("item", "stock_code")
    groups = skew_safe_join(
        connected_components(edges),
        codes.toDF("component", "group_code"),
        ["component"],
        "inner",
    )
    memberships = materialize(
        basket_lines(lines)
        .select("stock_code")
        .distinct()
        .join(
            groups.join(codes.toDF("node", "stock_code"), "node"), "stock_code", "left"
        )
        .select("stock_code", coalesce("group_code", "stock_code").alias("group_code"))
    )
    sizes = materialize(
        memberships.groupBy("group_code").agg(count("*").alias("group_size"))
    )
    return skew_safe_join(memberships, sizes, ["group_code"], "inner").select(
        "stock_code", "group_code", "group_size"
    )


def _merge_duplicate_projections(projections: DataFrame, weight: Column) -> DataFrame:
    """Merge projected baskets with the same prefix and remaining items into one weighted row."""
    return materialize_table(
        projections.groupBy("prefix", "rest").agg(F.sum(weight).alias("baskets"))
    )


def _frequent_partners(baskets: Baskets) -> DataFrame:
    """For each ``item``, collect the higher-numbered items that form a ``frequent`` pair with it."""
    pairs = shared_baskets(baskets)
    return materialize(
        pairs.groupBy(col("item_a").alias("item")).agg(
            collect_list("item_b").alias("frequent")
        )
    )


def _initial_projections(
    baskets: Baskets, partners: DataFrame, broadcast_partners: bool
) -> DataFrame:
    """Project each basket on each of its items, keeping the later items that form a frequent pair with that item."""
    stripes = stripes_of(
        baskets,
        baskets.chunks,
        partners.filter(size("frequent") > 1),
        broadcast_partners,
    )
    projected = stripes.select(
        "item", "basket", array_intersect("partners", "frequent").alias("rest")
    )
    if baskets.any_cut:
        chunks = projected.filter(isnotnull("basket") & (size("rest") > 0)).groupBy(
            "item", "basket"
        )
        reassembled = chunks.agg(
            sort_array(flatten(collect_list("rest"))).alias("rest")
        )
        projected = projected.filter(isnull("basket")).unionByName(reassembled)
    return _merge_duplicate_projections(
        projected.filter(size("rest") > 1).withColumn("prefix", array("item")), lit(1)
    )


def _extend_prefixes(
    projections: DataFrame, partners: DataFrame, broadcast_partners: bool
) -> DataFrame:
    """Extend each prefix by each remaining item, keeping the items that form a frequent pair with the added one."""
    candidates = skew_safe_join(
        projections.withColumn("item", explode("rest")),
        partners,
        ["item"],
        "inner",
        fits=broadcast_partners,
    )
    extended = candidates.select(
        array_append("prefix", col("item")).alias("prefix"),
        array_intersect("rest", "frequent").alias("rest"),
        "baskets",
    )
    return _merge_duplicate_projections(
        extended.filter(size("rest") > 0), col("baskets")
    )


def _frequent_itemsets_by_size(baskets: Baskets) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size three, four and so on, each as a ``prefix`` and a final ``item``.

    The number of frequent extensions per prefix is bounded by the minimum support, not the data volume:
    at a support of 1/1000, the number of frequent items is at most 1000 times the mean basket size.
    """
    partners = _frequent_partners(baskets)
    broadcast_partners = fits_broadcast(partners)
    projections = _initial_projections(baskets, partners, broadcast_partners)
    while True:
        projections = _extend_prefixes(projections, partners, broadcast_partners)
        itemsets = materialize(
            projections.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= baskets.threshold)
        )
        yield itemsets
        extensions = itemsets.groupBy("prefix").agg(
            collect_list("item").alias("frequent")
        )
        extensions = materialize(extensions.filter(size("frequent") > 1))
        if extensions.isEmpty():
            return
        pruned = skew_safe_join(projections, extensions, ["prefix"], "inner")
        projections = pruned.withColumn(
            "rest", array_intersect("rest", "frequent")
        ).drop("frequent")


def frequent_bundles(baskets: Baskets) -> DataFrame:
    """Find all itemsets of three or more products that meet the support threshold, using pattern growth."""
    itemsets = reduce(DataFrame.unionByName, _frequent_itemsets_by_size(baskets))
    bundles = itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )
    bundle_items = bundles.withColumn("item", explode("items"))
    return (
        skew_safe_join(
            bundle_items,
            baskets.products.select("item", "stock_code"),
            ["item"],
            "inner",
            fits=baskets.products_fit,
        )
        .groupBy("items", "baskets")
        .agg(sort_array(collect_list("stock_code")).alias("stock_codes"))
        .select(
            "stock_codes",
            size("stock_codes").alias("bundle_size"),
            "baskets",
            try_divide("baskets", lit(baskets.count)).alias("support"),
        )
    )


def product_bundles(lines: DataFrame, support: Support = BUNDLE_SUPPORT) -> DataFrame:
    """Return the sets of three or more products frequently bought in the same order, with no maximum size."""
    return frequent_bundles(collect_baskets(lines, support))
