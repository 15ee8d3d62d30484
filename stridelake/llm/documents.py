"""Helpers for building document keys and joining results back to a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces a null id in keys, so those documents sort last.
_NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8, the form used by every operator."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(sanitized_text()).alias("version"),
    )


KEY_TYPE = "struct<id: long, version: long>"


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the document key ``doc`` and the full sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("doc"),
        sanitized_text().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_as_struct(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``annotations`` (one row per ``doc`` key) to ``docs`` as a new struct column.

    Returns the joined DataFrame and the name of that column.
    """
    name = unique_column_name(docs, "facts")
    struct_df = annotations.select(F.struct("*").alias(name))
    return docs.join(struct_df, document_key() == F.col(name)["doc"], how), name


def rewrite_text(docs: DataFrame, replacement: Column) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, wherever ``replacement`` is not null."""
    temp_col = unique_column_name(docs, "replacement")
    updates = {"text": F.coalesce(temp_col, "text")}
    if length_type := dict(docs.dtypes).get("n_chars"):
        length = (
            F.length(temp_col)
            if length_type == "void"
            else F.length(temp_col).try_cast(length_type)
        )
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumn(temp_col, replacement).withColumns(updates).drop(temp_col)


def sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_ids`` distinct ``doc_id`` values."""
    ids = df.select(F.col("doc_id").cast("long")).dropna().distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
