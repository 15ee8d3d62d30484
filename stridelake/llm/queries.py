"""Queries that run the operators on Parquet tables, given a Spark session and a data directory.

The tables are ``documents``, ``labels``, ``embeddings`` and ``conversations``. Vocabularies are
loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import importance, line_quality, secret_scan, toxicity
from stridelake.llm.byte_pairs import BytePairs
from stridelake.llm.chats import format_chats
from stridelake.llm.near_duplicates import JaccardJoin
from stridelake.llm.packing import pack
from stridelake.llm.repeats import remove_repeats, find_repeats
from stridelake.llm.search import quantize, top_k
from stridelake.llm.tokens import tokenize_pieces, tokenizer_file

# Brute-force reference query for ``nearest_embeddings``, in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def learned_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    docs = read_table(spark, data_dir, "documents")
    return toxicity.learn_lexicon(docs, training_labels(spark, data_dir))


def token_pieces(docs: DataFrame) -> DataFrame:
    return tokenize_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


def line_quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, line labels, content ratio and quality prediction."""
    features = line_quality.extract_line_features(
        read_table(spark, sf_dir, "documents")
    )
    model = line_quality.fit_line_model(features, training_labels(spark, sf_dir))
    return line_quality.classify_lines(features, model).drop("doc")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance-resample toward high-quality documents, at their rate in the training labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = training_labels(spark, sf_dir)
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    return importance.resample(
        docs, importance.fit_log_ratios(docs, labels.filter(is_high_quality)), fraction
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each text and report their spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    lengths = F.transform(
        "spans", lambda span: (span["end"] - span["start"]).cast("long")
    )
    n_removed = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    cleaned = remove_repeats(docs, find_repeats(docs), spans_as="spans")
    return cleaned.select("doc_id", n_removed.alias("n_removed_words"), "spans", "text")


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at Jaccard >= 0.8 on five-word shingles."""
    return (
        JaccardJoin.of(read_table(spark, sf_dir, "documents")).classes().drop("text_id")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a lexicon learned from the training labels."""
    docs = read_table(spark, sf_dir, "documents")
    scores = toxicity.score_toxicity(docs, learned_lexicon(spark, sf_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and bytes."""
    tokenizer = BytePairs.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = F.col("ids")
    return tokenizer.encode(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and all spans.

    A span covers the full match, so the span of an assignment starts at the variable name.
    """
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(
        read_table(spark, sf_dir, "documents"), with_lead=True
    ).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth vector, find the ten others with the highest quantized inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, skip_own_id=True
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that is a prefix of a longer one."""
    return format_chats(read_table(spark, sf_dir, "conversations"))
