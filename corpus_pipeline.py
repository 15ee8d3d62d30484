"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema. Edge cases follow the conventions in
``stridelake.llm``: a null or empty text passes through every stage and becomes a single
end-of-text token, and duplicate rows are reduced to one.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.documents import unique_column_name
from stridelake.llm.near_duplicates import drop_near_duplicates
from stridelake.llm.packing import assemble_sequences, pack
from stridelake.llm.queries import learned_lexicon, read_table, token_pieces
from stridelake.llm.repeats import remove_repeats, find_repeats
from stridelake.llm.secret_scan import redact_secrets
from stridelake.llm.tasks import materialize_and_clean_up
from stridelake.llm.toxicity import drop_toxic
from stridelake.session import start_session
from stridelake.sources.scratch import scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, learned_lexicon(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of 50 or more words, and drop documents emptied as a result."""
    spans_col = unique_column_name(docs, "spans")
    deduped = remove_repeats(
        docs,
        materialize_and_clean_up(spark, partial(find_repeats, docs)),
        spans_as=spans_col,
    )
    return deduped.filter((F.size(spans_col) == 0) | (F.col("text") != "")).drop(
        spans_col
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
