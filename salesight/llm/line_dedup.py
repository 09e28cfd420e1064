"""Removal of lines that repeat across documents.

Boilerplate (menus, licence notes, greetings) shows up as the same line in many
documents. Lines are compared by a hash of their normalised text, so only hashes are
shuffled to find the repeats; the text moves once, to drop the lines by position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer blanks, A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    # On plain ASCII, lower() folds the same letters and is several times faster.
    return (F.when(F.octet_length(line) == F.char_length(line), F.lower(line))
            .otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_documents: int = 1) -> DataFrame:
    """Drop lines whose key occurs in more than ``max_documents`` documents.

    The document with the smallest ``doc_id`` keeps all its copies of such a line;
    every other document loses them. Keys under ``min_chars`` characters never count.

    Returns ``doc_id``, ``text`` (the remaining lines), ``n_lines`` (before dropping)
    and ``n_dropped``, one row per input row; other columns are ignored. A null or
    empty text is one empty line. Rows that share a ``doc_id`` count as one document,
    each keeping its own text; a null ``doc_id`` counts as one that follows all others.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The text's hash tells apart different rows that carry the same doc_id.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = keyed.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
    keyed = keyed.where(F.length("key") >= min_chars)
    # Two hashes with different seeds: 128 bits keep chance collisions out at any size.
    hashed = staged(keyed.select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"),
                                 F.xxhash64(F.lit(1), "key").alias("h2")), "line-hashes")

    # A common line costs one row per document, then one partial count per task.
    holders = hashed.select("h1", "h2", "doc_id").distinct()
    common = (holders.groupBy("h1", "h2")
              .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))
              .where(F.col("documents") > max_documents).select("h1", "h2", "keeper"))
    dropped = (hashed.join(common, ["h1", "h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("in_doc"), F.col("version").alias("in_version"))
               .agg(F.sort_array(F.collect_set("pos")).alias("drops")))

    # Position lists are small beside the texts: hashing them spares sorting the texts.
    docs = docs.join(dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("in_doc"))
                     & (F.xxhash64("text") == F.col("in_version")), "left")
    docs = docs.select("doc_id", "text", "drops", F.split("text", "\n").alias("lines"))
    return docs.select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text"))
         .otherwise(F.array_join(_without(F.col("lines"), F.col("drops")), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def _without(items: Column, drops: Column) -> Column:
    """``items`` without the sorted 0-based positions ``drops``: the stretches between
    two dropped positions, strung together, so the cost is linear in the items."""
    stops = F.concat(drops, F.array(F.size(items)))
    return F.flatten(F.transform(stops, lambda stop, i: F.slice(
        items,
        F.when(i == 0, F.lit(1)).otherwise(F.get(drops, i - 1) + 2),
        F.when(i == 0, stop).otherwise(stop - F.get(drops, i - 1) - 1))))
