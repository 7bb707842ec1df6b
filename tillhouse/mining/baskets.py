"""Exact item co-occurrence counts for baskets of any size.

Small baskets are stored as arrays, so the number of pairs per item is bounded by a constant.
Large baskets are stored as one row per item. They are only probed for existing candidate pairs,
and generate new candidates only from the items that remain after pruning.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_aggregate, disable_broadcast, union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

MAX_ARRAY_SIZE = 128
TILE_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """Baskets keyed by surrogate id: ``small`` (basket, items), ``large`` (basket, item, size)."""

    small: DataFrame
    large: DataFrame | None

    def members(self) -> DataFrame:
        """Return one row per basket and item."""
        exploded = self.small.select("basket", explode("items").alias("item"))
        return (
            exploded if self.large is None else exploded.union(self.large.drop("size"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        n_large = (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )
        return self.small.count() + n_large


def _pack(basket_items: DataFrame, min_size: int) -> DataFrame:
    grouped = basket_items.groupBy("basket").agg(
        sort_array(collect_set("item")).alias("items")
    )
    filtered = grouped.filter(size("items") >= min_size)
    return materialize(
        filtered.select(monotonically_increasing_id().alias("basket"), "items")
    )


def build_baskets(
    basket_items: DataFrame, max_array_size: int = MAX_ARRAY_SIZE, min_size: int = 1
) -> Baskets:
    """Group (basket, item) rows into baskets, counting first to avoid collecting large groups."""
    oversized_counts = (
        basket_items.groupBy("basket").count().filter(col("count") > max_array_size)
    )
    oversized = materialize(
        oversized_counts.select("basket", monotonically_increasing_id().alias("id"))
    )
    if oversized.isEmpty():
        return Baskets(_pack(basket_items, min_size), None)

    tagged = materialize(basket_items.join(oversized, "basket", "left"))
    is_small = col("id").isNull()
    large_items = (
        tagged.filter(~is_small)
        .select((-1 - col("id")).alias("basket"), "item")
        .distinct()
    )
    sizes = large_items.groupBy("basket").agg(F.count("*").alias("size"))
    large = materialize(join_aggregate(large_items, sizes, "basket"))
    return Baskets(_pack(tagged.filter(is_small), min_size), large)


def generate_small_basket_pairs(baskets: Baskets) -> DataFrame:
    """Return (basket, a, b) for every item pair a < b in the small baskets."""
    exploded = baskets.small.select(
        "basket", "items", posexplode("items").alias("at", "a")
    )
    later_items = F.slice("items", col("at") + 2, size("items"))
    return exploded.select("basket", "a", explode(later_items).alias("b"))


def generate_tiled_pairs(pruned: DataFrame) -> DataFrame:
    """Generate the distinct pairs a < b in pruned large baskets, using tiles of bounded size."""
    n_blocks = ceil(col("size") / TILE_SIZE)
    block = col("block")
    blocks = pruned.groupBy(
        "basket", "size", pmod(xxhash64("item"), n_blocks).alias("block")
    )
    blocks = blocks.agg(collect_list("item").alias("items"))
    replicated = blocks.select(
        "basket",
        explode(sequence(block, n_blocks - 1)).alias("block"),
        col("items").alias("xs"),
    )
    tiles = (
        disable_broadcast(replicated)
        .join(blocks, ["basket", "block"])
        .select("xs", "items")
    )
    return (
        tiles.repartition(get_shuffle_partitions(pruned.sparkSession))
        .select(explode("xs").alias("x"), "items")
        .select("x", explode("items").alias("y"))
        .filter(col("x") != col("y"))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
    )


def find_pairs_in_large_baskets(large: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (basket, a, b) for each occurrence of the given distinct pairs in a large basket.

    Each pair is looked up in the baskets of its less frequent item.
    """
    item_counts = materialize(large.groupBy("item").count())
    pairs_with_counts = pairs.select("a", "b")
    for side in "ab":
        pairs_with_counts = pairs_with_counts.join(
            item_counts.toDF(side, f"n_{side}"), side
        )
    a_is_rarer = col("n_a") <= col("n_b")
    probes = pairs_with_counts.select(
        "a",
        "b",
        when(a_is_rarer, col("a")).otherwise(col("b")).alias("rarer"),
        when(a_is_rarer, col("b")).otherwise(col("a")).alias("item"),
    )
    return (
        probes.join(large.select("basket", col("item").alias("rarer")), "rarer")
        .join(large, ["basket", "item"], "left_semi")
        .select("basket", "a", "b")
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return (a, b, n_baskets) for every pair a < b found in at least ``min_baskets`` baskets."""
    counts = (
        generate_small_basket_pairs(baskets)
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_baskets"))
    )
    if (large := baskets.large) is not None:
        # Prefix filtering: a pair in at least min_baskets large baskets survives in one of them
        # after each item is dropped from its min_baskets - 1 largest baskets. A few very large
        # baskets therefore generate no candidates.
        largest = top_n_per_group(
            large, ["item"], [desc("size"), "basket"], min_baskets - 1
        )
        pruned = large.join(largest, ["basket", "item"], "left_anti")
        candidates = (
            counts.select("a", "b").union(generate_tiled_pairs(pruned)).distinct()
        )
        large_matches = find_pairs_in_large_baskets(large, candidates).select(
            "a", "b", lit(1)
        )
        counts = (
            counts.union(large_matches)
            .groupBy("a", "b")
            .agg(F.sum("n_baskets").alias("n_baskets"))
        )
    return counts.filter(col("n_baskets") >= min_baskets)


def _filter_basket_items(baskets: Baskets, items: DataFrame) -> Baskets:
    """Restrict the baskets to the given items."""
    small = Baskets(baskets.small, None).members().join(items, "item", "left_semi")
    if (large := baskets.large) is not None:
        large = materialize(
            large.join(items, "item", "left_semi").select(*large.columns)
        )
    return Baskets(_pack(small, min_size=2), large)


def pair_affinity(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the result of `find_frequent_pairs` with confidence_ab, confidence_ba and lift."""
    item_counts = materialize(baskets.members().groupBy("item").count())
    frequent_items = item_counts.filter(col("count") >= min_baskets)
    n_ab = col("n_baskets")
    n_a = col("n_a")
    n_b = col("n_b")
    return (
        find_frequent_pairs(_filter_basket_items(baskets, frequent_items), min_baskets)
        .join(item_counts.toDF("a", "n_a"), "a")
        .join(item_counts.toDF("b", "n_b"), "b")
        .select(
            "a",
            "b",
            n_ab,
            (n_ab / n_a).alias("confidence_ab"),
            (n_ab / n_b).alias("confidence_ba"),
            (n_ab * float(baskets.count()) / (n_a.cast("double") * n_b)).alias("lift"),
        )
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_array_size: int = MAX_ARRAY_SIZE
) -> DataFrame:
    """Return (items, n_baskets) for itemsets of size 2 or more in at least ``min_baskets`` baskets.

    Itemsets grow by one item per level. A basket's frequent itemsets that differ only in their last
    item form a basket at the next level, where a frequent pair represents a larger frequent
    itemset. Unlike Spark's FPGrowth, this never collects the frequent items on one machine.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    basket_items = basket_items.join(frequent_items, "item", "left_semi")
    baskets = build_baskets(
        basket_items.withColumn("item", array("item")), max_array_size, min_size=2
    )
    merged_itemset = array_union("a", "b")
    itemsets_by_level = []
    while True:
        pairs = materialize(find_frequent_pairs(baskets, min_baskets))
        itemsets_by_level.append(
            pairs.select(merged_itemset.alias("items"), "n_baskets")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if pairs.count() < len(itemsets_by_level) + 2:
            return union_all(itemsets_by_level)

        occurrences = generate_small_basket_pairs(baskets).join(
            pairs, ["a", "b"], "left_semi"
        )
        if baskets.large is not None:
            occurrences = occurrences.unionByName(
                find_pairs_in_large_baskets(baskets.large, pairs)
            )
        basket_items = occurrences.select(
            struct("basket", "a").alias("basket"), merged_itemset.alias("item")
        )
        if baskets.large is None:
            baskets = Baskets(_pack(basket_items, min_size=2), None)
        else:
            baskets = build_baskets(
                materialize(basket_items), max_array_size, min_size=2
            )
