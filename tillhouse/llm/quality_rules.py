"""Document quality filtering with interpretable rules learned from labelled examples."""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.corpus import sample_labels, select_text_bytes, hash_uniform
from tillhouse.llm.decision_list import Rule, first_matching_rule, learn_rules
from tillhouse.sources.scratch import materialize

MAX_LABELS = 100_000

# The character class counted by each statistic.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_NOT_WORD_CHARACTERS = string.whitespace.encode() + bytes(range(0x80, 0xC0))

STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_word_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Features available to rules in addition to the word count, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_word_lines"),
    "dup_line_share": ("n_dup_lines", "n_word_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def _count_repeat_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeat = np.fromiter(map(counts.get, trigrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeat, [1, 1, 1]))


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(set(words)),
        _count_repeat_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *(
            len(text) - len(text.translate(None, chars))
            for chars in _CHARACTER_COUNTS.values()
        ),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and `STATISTICS`, all zero for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    """

    def compute_statistics(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *map(
            list, zip(*map(_compute_text_statistics, batch["text"].to_pylist()))
        )

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    return map_slices(select_text_bytes(docs), "text", compute_statistics, schema)


def _build_features() -> dict[str, Column]:
    ratios = {
        name: col(num) / greatest(denom, lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratios}


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that reject low-quality documents from at most ``max_labels`` examples.

    Returns no rules unless the sample contains both high- and low-quality examples.
    """
    features = _build_features()
    examples = (
        statistics.join(sample_labels(labels, statistics, max_labels, seed), "doc_id")
        .withColumns({**features, "draw": hash_uniform(seed, "example")})
        .select("draw", "doc_id", "is_good", *features)
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    is_low_quality = ~examples["is_good"].to_numpy()
    return learn_rules(
        {name: examples[name].to_numpy() for name in features}, is_low_quality
    )


def apply_quality_rules(
    statistics: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add a ``kept`` flag and rejection reasons to the output of `text_statistics`.

    ``base_failed`` flags documents with too few words or too many repeated words, and
    ``rejected_by`` describes the first learned rule that matches.
    """
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    evaluated = statistics.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * n_repeats > max_repeat_percent * n_words),
            "rejected_by": first_matching_rule(rules, _build_features()),
        }
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def judge_by_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Compute statistics, learn rules from the labelled documents, and run `apply_quality_rules`.

    Null and empty texts fail the base rules. See `corpus` for how other irregular rows and labels
    are handled.
    """
    statistics = materialize(text_statistics(docs))
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_labels)
    )
