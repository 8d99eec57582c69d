"""Repeated lines, long ones also with small edits, removed from all but the first document that has them.

Edit join by segments: a line cut into EDITS + 1 segments keeps one of them
whole under up to EDITS edits. Each distinct line lists its segments in an index
by line length, and probes the index for equal and slightly shorter lines with
the few substrings that could be their segments. An edit distance that gives up
beyond EDITS confirms the pairs. All steps are built-in column functions.

Most segments have no partner; bit filters drop these where they are read. Among
the lines that share a segment, each is compared with the earliest one first, and
only those that differ from it are compared with the others, so a large group of
near copies costs one comparison a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bits import bit_filter, perhaps_in
from touchline.session import ensure_checkpoint_dir

EDITS = 2
LEAST_CHARS = 20


def _segment(line: Column, length: Column, number: int, shift: int, shorter: int) -> Column:
    """Key of the substring that would be segment ``number`` of a line shorter by ``shorter``, moved by ``shift``."""
    total = length - shorter
    width = F.floor(total / (EDITS + 1)).cast("int")
    size = width if number < EDITS else total - width * EDITS
    return F.xxhash64(total, F.lit(number), F.substring(line, width * number + 1 + shift, size))


def _index_keys(line: Column, length: Column) -> Column:
    return F.array(*(_segment(line, length, i, 0, 0) for i in range(EDITS + 1)))


def _probe_keys(line: Column, length: Column) -> Column:
    """Keys of the substrings that may be a segment of another line; a line's own segments are not among them.

    Edits before a segment move it by at most its number; those after it bound the shift from the other end.
    """
    return F.array(*(
        _segment(line, length, i, shift, shorter)
        for shorter in range(EDITS + 1)
        for i in range(EDITS + 1)
        for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1)
        if shorter or shift
    ))


def _shared_segments(long: DataFrame) -> DataFrame:
    """Segments that several lines have or probe for: key, id and place of the line, and whether it is in the index."""
    length = F.char_length("line")
    index, probes = (long.select("id", "place", F.explode(keys(F.col("line"), length)).alias("key")) for keys in (_index_keys, _probe_keys))
    probes = perhaps_in(probes, "key", bit_filter(index.select("key"))).groupBy("key", "id").agg(F.min("place").alias("place")).checkpoint()
    twice = index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    index = perhaps_in(index, "key", bit_filter(twice.union(probes.select("key")))).groupBy("key", "id").agg(F.min("place").alias("place"))
    found = index.withColumn("indexed", F.lit(True)).unionByName(probes.withColumn("indexed", F.lit(False))).checkpoint()
    shared = found.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("indexed").alias("any")).where("low < high and any")
    return found.join(shared.select("key"), "key", "left_semi").checkpoint()


def _edited_lines(long: DataFrame) -> DataFrame:
    """Ids of the lines that are within EDITS edits of an earlier line."""
    found = _shared_segments(long)
    ids = found.select("id").distinct()
    texts = perhaps_in(long.select("id", "line"), "id", bit_filter(ids)).join(ids, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        earlier = texts.select(F.col("id").alias("other"), F.col("line").alias("other_line"))
        return pairs.distinct().join(texts, "id").join(earlier, "other").where(F.levenshtein("line", "other_line", EDITS) >= 0).select("id").distinct().checkpoint()

    # One line of a pair is in the index; the other may be there too.
    earliest = found.groupBy("key").agg(
        F.min(F.struct("place", "id")).alias("any"),
        F.min(F.when(F.col("indexed"), F.struct("place", "id"))).alias("indexed_one"),
    )
    head = F.when(F.col("indexed"), F.col("any")).otherwise(F.col("indexed_one"))
    near_head = similar(found.join(earliest, "key").where(F.col("place") > head["place"]).select("id", head["id"].alias("other")))
    others = found.select("key", F.col("id").alias("other"), F.col("place").alias("other_place"), F.col("indexed").alias("other_indexed"))
    rest = found.join(near_head, "id", "left_anti").join(others, "key").where("place > other_place and (indexed or other_indexed)")
    return near_head.union(similar(rest.select("id", "other")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row and column of ``docs`` with repeated lines taken out of text, and n_lines and n_removed.

    A line is repeated when an earlier one, by doc_id and place, is equal or, for
    lines of LEAST_CHARS characters or more, within EDITS edits; lines are judged
    on the input, not on what is left. Shorter blank lines stay. A null text stays null and
    has no lines. Rows without a doc_id come last; rows with the same doc_id and
    text are judged as one. Columns named n_lines or n_removed are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    split = rows.select("row", F.coalesce("doc.doc_id", F.lit(2**63 - 1)).alias("rank"), F.posexplode(F.split("doc.text", "\n")).alias("at", "line"))
    length = F.char_length("line")
    lines = split.where((length >= LEAST_CHARS) | F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))
    lines = lines.withColumn("place", F.struct("rank", "row", "at"))
    firsts = lines.groupBy("id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    edited = _edited_lines(lines.where(length >= LEAST_CHARS)).withColumn("edited", F.lit(True))
    repeated = firsts.join(edited, "id", "left").where("times > 1 or edited").checkpoint()
    gone = (
        perhaps_in(lines.select("id", "place"), "id", bit_filter(repeated.select("id"))).join(repeated, "id")
        .where(F.col("edited").isNotNull() | (F.col("place") != F.col("first")))
        .groupBy("place.row").agg(F.collect_set("place.at").alias("gone"))
    )
    whole = F.split("doc.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(whole, i)), "\n"))
    return (
        rows.join(gone, "row", "left")
        .select(
            F.col("doc").withField("text", text).alias("doc"),
            F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(whole)).cast("long").alias("lines_before"),
            F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("lines_gone"),
        )
        .select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")), F.col("lines_before").alias("n_lines"), F.greatest("lines_gone", F.lit(0)).alias("n_removed"))
    )
