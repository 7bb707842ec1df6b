"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
All stages except the last preserve the input schema, including extra columns. See
`tillhouse.llm.corpus` for how null texts, duplicate rows and other edge cases are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import filter_documents, read_documents, read_labels
from tillhouse.llm.importance import resample_by_importance
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import balanced_mixture, load_training_vocabulary
from tillhouse.llm.simhash import without_near_duplicates
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize, temporary_steps


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Keep all of them if none is labeled."""
    scored_df = resample_by_importance(docs, read_labels(spark, sf_dir))
    return filter_documents(docs, scored_df.filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower ID. No documents are dropped."""
    return remove_repeated_lines(docs, min_chars=10)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group. Empty texts form one group."""
    return without_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance the mixture by source, language and topic."""
    return balanced_mixture(docs).kept_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and position in a 2,048-token sequence."""
    return pack_documents(docs, load_training_vocabulary(spark), capacity=2048)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with temporary_steps(spark):
        run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
