"""Builders and helpers for small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "an be ci do er fu ga ho in ja ke lo mi nu or pé qui ra su tä".split()
_WORDS = [
    a + b + c
    for a in _SYLLABLES
    for b in ["", *_SYLLABLES[:9]]
    for c in ("", "s", "ing")
]
_FREQUENCIES = [1 / rank for rank in range(3, len(_WORDS) + 3)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "ÉCOLE école İstanbul ΣΑΣ ß",
    "no break em\x85next\x1cfile\x00nul",
    "日本語のテキスト 🙂🙂 é",
    "it's  'spaced'   out \n\n\nand we'll see\r\n",
    "before <|endoftext|> after",
    "a" * 3000,
    "la la " * 700,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _FREQUENCIES, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).rstrip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, n_words).split()
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * n_words),
    ][seed % 4]


def make_corpus(
    spark: SparkSession, texts: dict[int, str | None], n_partitions: int = 3
) -> DataFrame:
    """Build a corpus from texts keyed by ID, with a mix of languages and sources including null."""
    languages = ["en", "en", "de", None]
    sources = ["web", "books", None]
    rows = [
        (doc_id, text, languages[doc_id % 4], sources[doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(n_partitions).cache()


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign sparse, unordered document IDs to the texts, including negative IDs."""
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    return dict(zip(ids, texts))


def make_labels(spark: SparkSession, quality_by_id: dict[int, int | None]) -> DataFrame:
    return spark.createDataFrame(
        list(quality_by_id.items()), "doc_id bigint, quality int"
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(sql: str, dataset: str) -> list[tuple]:
    """Run SQL in DuckDB against the dataset's documents table."""
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{dataset}/documents.parquet"))
    return connection.execute(sql).fetchall()


def add_edge_case_rows(docs: DataFrame) -> DataFrame:
    """Add exact and conflicting duplicates, null IDs and columns that clash with internal names."""
    conflicts_df = docs.filter("text IS NOT NULL").withColumn(
        "text", concat("text", lit(" later"))
    )
    df = (
        docs.union(docs).union(conflicts_df).union(docs.withColumn("doc_id", lit(None)))
    )
    extra_cols = """
        row place range count start length ids offset piece group key lines line_nos n_lines kept
        fingerprint component_id cell topic weight n_tokens probability shard slot is_good a.b
    """
    return (
        df.withColumns(dict.fromkeys(extra_cols.split(), lit("extra")))
        .coalesce(3)
        .cache()
    )
