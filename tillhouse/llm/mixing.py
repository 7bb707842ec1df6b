"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents with the same level in every dimension form a cell. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), fits one weight per cell by scaling the weights to match each
dimension's marginals in turn until convergence. A cell's weight, capped at 1, is the sampling
probability of its documents. Everything runs in Spark SQL; no rows are processed in Python.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    lower,
    regexp_count,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.llm.corpus import dedup_by_doc_id, hash_uniform
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

# Unnormalised token shares per level, or an exponent applied to the current shares.
Target = Mapping[str | None, float] | float

MAX_SINGLE_TASK_CELLS = 100_000
SWEEPS_PER_STEP = 4
_MAX_WEIGHT = 1_000_000

# Lower-case keywords for each topic, for corpora without their own topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": ("api_key", "password", "secret", "token", "function"),
    "contact": ("@", "phone", "http"),
}


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a proxy for tokens. Returns 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0))


def keyword_topic(
    text_col: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a case-insensitive keyword match, defaulting to ``general``."""

    def match_topic(lower_text: Column) -> Column:
        matches = (
            when(lower_text.contains(term), topic)
            for topic, terms in keywords.items()
            for term in terms
        )
        return coalesce(*matches, lit("general"))

    # Bind the text to a lambda variable so it is lower-cased once rather than once per keyword.
    return transform(array(lower(text_col)), match_topic)[0]


class _CellTable:
    """Computes marginal sums over a table whose ``cell`` array holds one level per dimension.

    Small tables are raked in a single task with no shuffle. Larger tables use an aggregate and join
    so a level's cells need not be in one partition. Both strategies produce the same weights.
    """

    def __init__(self, df: DataFrame, max_single_task_cells: int):
        self.rows = materialize(df)
        self._is_small = self.rows.count() <= max_single_task_cells

    def add(self, **columns: Column) -> None:
        self.rows = self.rows.withColumns(columns)

    def add_sum(self, name: str, value: Column, dimension: int | None = None) -> None:
        """Add a column with the sum per level of ``dimension``, or the grand total if None."""
        level = expr(
            "slice(cell, 1, 0)" if dimension is None else f"array(cell[{dimension}])"
        )
        if self._is_small:
            total = F.sum(value).over(Window.partitionBy(level))
            self.rows = self.rows.coalesce(1).withColumn(name, total)
        else:
            keyed_df = self.rows.withColumn("level", level)
            totals_df = keyed_df.groupBy("level").agg(F.sum(value).alias(name))
            self.rows = materialize(
                join_aggregate(keyed_df.drop(name), totals_df, "level")
            )

    def greatest(self, value: Column) -> float:
        self.rows = materialize(self.rows)
        return self.rows.agg(F.max(value)).first()[0] or 0.0


def _add_marginal_target(
    cells: _CellTable, dimension: int, target: Target, token_share: float
) -> None:
    """Add ``goal_<dimension>``, the target token count for each cell's level of that dimension."""
    n_tokens = col("n_tokens")
    level_tokens = col("in_level")
    cells.add_sum("in_level", n_tokens, dimension)
    if isinstance(target, Mapping):
        level = col("cell")[dimension]
        cases = (
            when(level.eqNullSafe(name), float(share)) for name, share in target.items()
        )
        share = coalesce(*cases, lit(0.0))
    else:
        share = F.pow(level_tokens, target)
    cells.add_sum("all_shares", try_divide(share * n_tokens, level_tokens))
    target_tokens = try_divide(share, "all_shares") * token_share * col("in_corpus")
    cells.add(**{f"goal_{dimension}": when(share > 0, target_tokens).otherwise(0.0)})


def _rake(
    cells: _CellTable, n_dimensions: int, tolerance: float, max_sweeps: int
) -> None:
    """Scale ``weight`` towards the marginal targets until convergence or ``max_sweeps``."""
    probability = least("weight", lit(1.0))
    expected_tokens = probability * col("n_tokens")
    scaled_weights = [
        expr(
            f"least(weight * nvl(try_divide(goal_{dimension}, expected), 1), {_MAX_WEIGHT})"
        )
        for dimension in range(n_dimensions)
    ]
    for completed_sweeps in range(0, max_sweeps, SWEEPS_PER_STEP):
        for _ in range(min(SWEEPS_PER_STEP, max_sweeps - completed_sweeps)):
            cells.add(before=probability)
            for dimension, weight in enumerate(scaled_weights):
                cells.add_sum("expected", expected_tokens, dimension)
                cells.add(weight=weight)
        if cells.greatest(F.abs(try_divide(probability, "before") - 1)) <= tolerance:
            return


@dataclass(frozen=True)
class Mixture:
    """A corpus with a fitted sampling ``probability`` for each ``cell``.

    ``keys`` holds the ``doc_id`` and ``cell`` expressions. ``measured`` contains those columns plus
    ``n_tokens``.
    """

    docs: DataFrame
    dimensions: Sequence[str]
    keys: Sequence[Column]
    measured: DataFrame
    probabilities: DataFrame
    seed: int

    def _draw(self, df: DataFrame) -> DataFrame:
        is_sampled = hash_uniform(self.seed, "mix") < col("probability")
        return df.join(self.probabilities, "cell").withColumn("kept", is_sampled)

    def decisions(self) -> DataFrame:
        """Return the sampling decision for every document.

        Columns are ``doc_id``, a string per dimension, ``n_tokens``, ``probability`` and ``kept``.
        """
        levels = (col("cell")[i].alias(name) for i, name in enumerate(self.dimensions))
        decisions_df = self._draw(self.measured)
        return decisions_df.select("doc_id", *levels, "n_tokens", "probability", "kept")

    def kept_documents(self) -> DataFrame:
        """Return the documents selected by `decisions`, preserving all columns.

        Sampling is map-side, so no text is shuffled as long as the cell table can be broadcast.
        """
        packed_df = self.docs.select(*self.keys, struct("*").alias("row"))
        return self._draw(packed_df).filter("kept").select("row.*")


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    dimensions: Mapping[str, Column] | None = None,
    n_tokens: Column | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
    max_cells_in_a_task: int = MAX_SINGLE_TASK_CELLS,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of the tokens and meet each dimension's target.

    ``targets`` is keyed by document column names or by the names of expressions in ``dimensions``.
    A target is either a mapping from level to share, where unlisted levels get zero, or an exponent
    applied to the current shares: 1 preserves them and 0 makes them uniform. ``n_tokens`` defaults
    to `word_count`.

    Sampling is without replacement, so a level with too few tokens is kept in full and falls short
    of its target. If targets conflict, the last takes precedence. Null is treated as a regular
    level. Documents with no tokens use their cell's probability. See `corpus` for other edge cases.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a target, and a share of the tokens above 0 and up to 1"
        )
    levels = [
        (dimensions or {}).get(name, col(name)).cast("string") for name in targets
    ]
    n_tokens = F.greatest(word_count() if n_tokens is None else n_tokens, lit(0))
    docs = dedup_by_doc_id(docs)
    keys = [col("doc_id").cast("bigint").alias("doc_id"), array(*levels).alias("cell")]
    token_counts_df = materialize(
        docs.select(*keys, n_tokens.cast("bigint").alias("n_tokens"))
    )

    totals_df = token_counts_df.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
    cells = _CellTable(
        totals_df.withColumn("weight", lit(float(token_share))), max_cells_in_a_task
    )
    cells.add_sum("in_corpus", col("n_tokens"))
    for dimension, target in enumerate(targets.values()):
        _add_marginal_target(cells, dimension, target, token_share)
    _rake(cells, len(targets), tolerance, max_sweeps)

    probability = F.round(least("weight", lit(1.0)), 9).alias("probability")
    return Mixture(
        docs,
        [*targets],
        keys,
        token_counts_df,
        cells.rows.select("cell", probability),
        seed,
    )


def mix_to_targets(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, **options
) -> DataFrame:
    """Fit a mixture and return `Mixture.decisions`. See `fit_mixture` for arguments and edge cases."""
    return fit_mixture(docs, targets, token_share, **options).decisions()
