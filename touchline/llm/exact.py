"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step only looks at documents that still share everything compared so far,
so the whole text is hashed for surviving groups alone. Groups are counted by
pre-aggregated keys; no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 256


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Key values that more than one row has."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(*keys)


def exact_duplicates(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents form a group when ``text`` (the text column by default; pass an
    expression to normalise first) is identical; null counts as empty. Of a
    group the row with the largest doc_id stays. Rows without a doc_id group
    like others and only stay where no row of the group has one; repeated rows
    each count and each come back. Columns other than doc_id and those that
    ``text`` uses are ignored.
    """
    body = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select("doc_id", body.alias("body")).select(
        "doc_id", "body", F.octet_length("body").alias("size"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("head")
    )
    fingerprints = rows.withColumn("text_sha256", F.sha2("body", 256)).drop("body")
    by_size = rows.join(_shared(rows, "size"), "size", "left_semi")
    by_head = by_size.join(_shared(by_size, "size", "head"), ["size", "head"], "left_semi")
    members = by_head.select("doc_id", F.sha2("body", 256).alias("digest"))
    groups = members.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copied = groups.where("group_size > 1")
    keep_id = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return fingerprints.join(copied, F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
