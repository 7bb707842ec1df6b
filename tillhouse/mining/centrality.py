"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets.

Small baskets are expanded into edges. For a large basket, contributions are summed and each item
receives the total minus its own, which gives the same result at a cost linear in the basket size.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.mining.baskets import (
    Baskets,
    find_pairs_in_large_baskets,
    generate_small_basket_pairs,
    generate_tiled_pairs,
)
from tillhouse.operators.joins import join_aggregate, union_all
from tillhouse.session import cached, get_shuffle_partitions
from tillhouse.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20
ITERATIONS_PER_WRITE = 5
EDGES_PER_PACK = 1024

# Above this degree, an item's edges are split across tasks, at the cost of two extra small shuffles.
HUB_DEGREE = 1_000_000


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair (a, b) into two (item, other) rows, one per direction."""
    directions = (
        struct(col(x).alias("item"), col(y).alias("other")) for x, y in ("ab", "ba")
    )
    return pairs.select("*", inline(array(*directions))).drop("a", "b")


def _count_large_basket_neighbours(large: DataFrame) -> DataFrame:
    """Count the other items that share a large basket with each item, as ``n_neighbours``.

    Items in exactly the same large baskets, identified by a 128-bit fingerprint, have the same
    neighbours. Keeping one representative per fingerprint reduces a huge basket to a few items.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    fingerprints = materialize(large.groupBy("item").agg(struct(*hashes).alias("kind")))
    representatives = materialize(
        fingerprints.groupBy("kind").agg(
            F.min("item").alias("item"), count("*").alias("n_alike")
        )
    )
    edges = _symmetrize_pairs(
        generate_tiled_pairs(large.join(representatives, "item", "left_semi"))
    )
    neighbours = edges.join(
        representatives.select(col("item").alias("other"), "n_alike"), "other"
    )
    cross_group_counts = neighbours.groupBy("item").agg(
        F.sum("n_alike").alias("n_unlike")
    )
    n_neighbours = col("n_alike") - 1 + coalesce("n_unlike", lit(0))
    degrees = representatives.join(cross_group_counts, "item", "left").withColumn(
        "n_neighbours", n_neighbours
    )
    return fingerprints.join(degrees.select("kind", "n_neighbours"), "kind").drop(
        "kind"
    )


def _build_nodes(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return each item with its degree (``n_neighbours``) and total edge weight (``strength``)."""
    parts = [
        baskets.members().select("item"),
        _symmetrize_pairs(pairs).select(
            "item", lit(1).alias("n_neighbours"), col("weight").alias("strength")
        ),
    ]
    if (large := baskets.large) is not None:
        double_counted = (
            find_pairs_in_large_baskets(large, pairs).select("a", "b").distinct()
        )
        parts += [
            large.select("item", (col("size") - 1).alias("strength")),
            _count_large_basket_neighbours(large),
            _symmetrize_pairs(double_counted).select(
                "item", lit(-1).alias("n_neighbours")
            ),
        ]
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_neighbours", "strength")
    )
    return union_all(parts).groupBy("item").agg(*sums)


def _build_adjacency_lists(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node ``id`` with its ``edges``: targets and their normalized weights.

    Every iteration scans all edges, which is much faster with arrays than with one row per edge.
    The edges of a high-degree item are hashed into several buckets.
    """
    targets = nodes.select(col("item").alias("other"), col("id").alias("target"))
    edge = struct("target", (col("weight") / col("strength")).alias("share"))
    bucket = pmod(xxhash64("target"), ceil(col("n_neighbours") / EDGES_PER_PACK))
    return (
        _symmetrize_pairs(pairs)
        .join(nodes, "item")
        .join(targets, "other")
        .groupBy("id", bucket, (col("n_neighbours") > HUB_DEGREE).alias("is_hub"))
        .agg(collect_list(edge).alias("edges"))
        .select("id", "is_hub", "edges")
    )


def _compute_large_basket_weights(large: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the ``share`` of a node's score that goes to each other item in a large basket."""
    basket_items = large.filter(col("size") > 1).join(nodes, "item")
    return basket_items.select("basket", "id", (1 / col("strength")).alias("share"))


def _sum_large_basket_contributions(weights: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum the contributions an item receives from the other items in each of its large baskets."""
    contributions = weights.join(scores, "id").withColumn(
        "paid", col("score") * col("share")
    )
    totals = contributions.groupBy("basket").agg(F.sum("paid").alias("pool"))
    return join_aggregate(contributions, totals, "basket").select(
        "id", col("pool") - col("paid")
    )


def page_rank(baskets: Baskets, iterations: int = ITERATIONS) -> DataFrame:
    """Return (item, n_neighbours, score) after ``iterations`` steps from uniform initial scores."""
    pairs = materialize(
        generate_small_basket_pairs(baskets)
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
    nodes = materialize(
        _build_nodes(baskets, pairs).withColumn("id", monotonically_increasing_id())
    )
    n_items, n_isolated, max_degree = nodes.select(
        count("*"), count_if(col("strength") == 0), F.max("n_neighbours")
    ).first()
    if n_items == 0:
        return nodes.select("item", "n_neighbours", lit(0.0).alias("score"))
    has_hubs = max_degree > HUB_DEGREE
    with ExitStack() as stack:

        def repartition_and_cache(df: DataFrame) -> DataFrame:
            """Repartition by ``id`` and cache, so each iteration shuffles only the scores."""
            partitioned = materialize(df).repartition(
                get_shuffle_partitions(nodes.sparkSession), "id"
            )
            return stack.enter_context(cached(partitioned))

        edges = _build_adjacency_lists(pairs, nodes)
        hub_edges = materialize(edges.filter("is_hub")) if has_hubs else None
        edges = repartition_and_cache(edges.filter("NOT is_hub"))
        large_weights = (
            None
            if baskets.large is None
            else repartition_and_cache(
                _compute_large_basket_weights(baskets.large, nodes)
            )
        )

        # Isolated items all have the base score and redistribute it uniformly, so it can be
        # computed analytically without a pass over the data.
        base_score = 1 / n_items
        scores = nodes.select("id", lit(base_score).alias("score"))
        for iteration in range(1, iterations + 1):
            base_score = (1 - DAMPING + DAMPING * n_isolated * base_score) / n_items
            scored_edges = edges.join(scores.hint("shuffle_hash"), "id")
            if has_hubs:
                scored_edges = scored_edges.union(
                    join_aggregate(hub_edges, scores, "id")
                )
            scored_edges = scored_edges.select("score", inline("edges"))
            contributions = scored_edges.select(
                "target", col("score") * col("share")
            ).toDF("id", "amount")
            if large_weights is not None:
                contributions = contributions.union(
                    _sum_large_basket_contributions(large_weights, scores)
                )
            score = base_score + DAMPING * F.sum("amount")
            scores = contributions.groupBy("id").agg(score.alias("score"))
            is_reused = has_hubs or large_weights is not None
            if (
                is_reused
                or iteration % ITERATIONS_PER_WRITE == 0
                or iteration == iterations
            ):
                scores = materialize(scores)

    score = coalesce("score", lit(base_score))
    return nodes.join(scores, "id", "left").select(
        "item", "n_neighbours", score.alias("score")
    )
