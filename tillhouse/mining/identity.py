"""Identity resolution: find customer accounts that probably belong to the same person.

Accounts that share a match key are each linked to the minimum id in the group rather than pairwise,
so even a name shared by a third of all accounts produces only one edge per account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    least,
    length,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions import names
from tillhouse.model import WALK_IN_CUSTOMER
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_aggregate, disable_broadcast
from tillhouse.operators.parsing import evaluate_once
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize

# Base score for each kind of name match.
SIMILARITY_SCORES = {
    "same_words": 1.0,
    "misspelt": 0.85,
    "extra_word": 0.8,
    "shortened": 0.7,
    "initial": 0.6,
}

# Score multiplier for accounts that have no store in common.
DIFFERENT_STORE_FACTOR = 0.65

# Score multiplier for an inexact match on a single-word name.
SINGLE_WORD_FACTOR = 0.6

# Above this many accounts per name the score decreases, since a common name is weaker evidence.
TYPICAL_ACCOUNTS_PER_PERSON = 4

# Words shorter than this score lower, since a one-letter edit is more likely a different name.
DISTINCTIVE_WORD_LENGTH = 5


def build_identity_clusters(silver_df: DataFrame) -> DataFrame:
    """Return each customer_id with its cluster_id (the cluster's minimum id) and cluster_size.

    Ids are linked if they used the same name at the same store, ignoring case and surrounding
    spaces. Clusters are the connected components of the resulting graph.
    """
    name = lower(trim("customer_name"))
    customer_names = materialize(
        silver_df.select("customer_id", "store_id", name.alias("name")).distinct()
    )
    shared_names = (
        customer_names.filter(col("name") != "")
        .groupBy("store_id", "name")
        .agg(F.min("customer_id").alias("b"), count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    links = join_aggregate(
        customer_names.withColumnRenamed("customer_id", "a"),
        shared_names,
        ["store_id", "name"],
    )
    edges = links.filter(col("a") != col("b")).select("a", "b").distinct()

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        customer_names.select("customer_id")
        .distinct()
        .join(join_aggregate(members, clusters, "component"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("cluster_id", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return name_id, matched_id, match_kind and trust for spellings that differ in one word.

    Each word is expanded into its single-typo and abbreviated variants, which are looked up using
    the rest of the name as a blocking key. This avoids pairwise name comparisons and shuffles only
    hashes.
    """
    word = col("word")
    name_words = split("spelling", " ")
    other_words = array_remove(name_words, word)
    tokens = spellings.withColumn("word", explode(name_words)).select(
        "name_id",
        word,
        xxhash64(array_join(other_words, " ")).alias("context"),
        size(other_words).alias("n_others"),
    )
    # Prune contexts that occur in only one name, since they cannot produce a match.
    shared_contexts = tokens.groupBy("context").count().filter(col("count") > 1)
    candidate_tokens = materialize(
        join_aggregate(tokens, shared_contexts, "context", "left_semi")
    )
    char_positions = candidate_tokens.withColumn(
        "position", explode(sequence(lit(1), length(word)))
    )
    typo_variants = names.generate_typo_variants(word, col("position"))
    variant = col("form")

    def build_lookup_keys(*variants: Column) -> DataFrame:
        """Explode and hash the variants, dropping those that retain no letter of the word."""
        exploded = char_positions.withColumn("form", explode(array(*variants))).filter(
            ~variant.isin("", "?")
        )
        return exploded.withColumn("key", xxhash64("form"))

    index = build_lookup_keys(typo_variants.masked, when(col("position") == 1, word))
    index = index.groupBy("context", "key").agg(F.min("name_id").alias("matched_id"))
    match_kind = (
        when(length(variant) == 1, "initial")
        .when(length(variant) < length(word) - 1, "shortened")
        .otherwise("misspelt")
    )
    confidence = least(length(word) / DISTINCTIVE_WORD_LENGTH, lit(1.0))
    confidence *= when(col("n_others") == 0, SINGLE_WORD_FACTOR).otherwise(1.0)
    probes = build_lookup_keys(*typo_variants).filter(variant != word)
    probes = probes.withColumns({"match_kind": match_kind, "trust": confidence})
    variant_matches = join_aggregate(
        disable_broadcast(probes), index, ["context", "key"]
    ).select("name_id", "matched_id", "match_kind", "trust")
    extra_word_matches = tokens.filter(col("n_others") > 1).select(
        "name_id", "context", lit("extra_word"), lit(1.0)
    )
    return variant_matches.filter(col("name_id") != col("matched_id")).union(
        extra_word_matches
    )


def find_fuzzy_matches(silver_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per pair of likely duplicate accounts, with match evidence and a score.

    Names from both tables are normalised to ignore case, accents and word order. The score ranges
    from 0 to 1 and starts at the `SIMILARITY_SCORES` value for the match kind. It is reduced if the
    accounts share no store, if the name is common, or if the name or the differing word is short.
    No minimum score is applied, so callers should filter by a threshold that suits their use case.
    """
    silver_customers = silver_df.select("customer_id", "customer_name", "store_id")
    spelling = array_join(names.person_words(col("customer_name")), " ")
    # Also list every account under a null store so that it can match across stores.
    accounts = materialize(
        silver_customers.unionByName(customers, allowMissingColumns=True)
        .filter(col("customer_id") != WALK_IN_CUSTOMER)
        .distinct()
        .withColumn("spelling", evaluate_once(spelling))
        .filter(col("spelling") != "")
        .withColumn("store_id", explode(array("store_id", lit(None))))
        .select("customer_id", "spelling", struct("store_id").alias("place"))
        .distinct()
        .withColumn("name_id", xxhash64("spelling"))
    )
    spellings = accounts.select("name_id", "spelling").distinct()
    name_matches = _find_similar_spellings(spellings).union(
        spellings.select("name_id", "name_id", lit("same_words"), lit(1.0))
    )
    match_targets = (
        accounts.withColumnsRenamed(
            {"name_id": "matched_id", "spelling": "matched_spelling"}
        )
        .groupBy("matched_id", "matched_spelling", "place")
        .agg(
            F.min("customer_id").alias("matched_customer_id"),
            count("*").alias("n_bearers"),
        )
    )

    shares_store = col("place.store_id").isNotNull()
    similarity_map = create_map(
        *(lit(part) for entry in SIMILARITY_SCORES.items() for part in entry)
    )
    score = (
        similarity_map[col("match_kind")]
        * col("trust")
        * when(shares_store, 1.0).otherwise(DIFFERENT_STORE_FACTOR)
        * least(lit(1.0), TYPICAL_ACCOUNTS_PER_PERSON / col("n_bearers"))
    )
    id_cols = "customer_id", "matched_customer_id"
    candidate_pairs = (
        join_aggregate(
            accounts.join(name_matches, "name_id"),
            match_targets,
            ["matched_id", "place"],
        )
        .withColumns({"shares_store": shares_store, "score": score})
        .filter(col(id_cols[0]) != col(id_cols[1]))
        .withColumn("pair", sort_array(array(*id_cols)))
    )
    evidence_cols = "spelling", "matched_spelling", "match_kind", "shares_store"
    best_matches = first_per_group(
        candidate_pairs, ["pair"], [desc("score"), *id_cols, *evidence_cols]
    )
    return best_matches.select(*id_cols, *evidence_cols, "score")
