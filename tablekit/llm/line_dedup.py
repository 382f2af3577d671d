"""Dropping lines that many documents share, such as menus, notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.shared import settled
from tablekit.sources.tables import read_input

SPACES = " \t\n\u000b\f\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)  # then lower() does the same, faster
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))


def _hashes(key: Column) -> Column:
    """128 bits that stand for a line's key."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _marks(places: Column) -> Column:
    """An array that is true at the given ascending places and null at those before."""
    previous = F.slice(F.concat(F.array(F.lit(-1)), places), F.lit(1), F.size(places))
    gaps = F.zip_with(places, previous, lambda place, before: place - before - 1)
    return F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(None).cast("boolean"), gap),
                                                            F.array(F.lit(True)))))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      copies_as_one: bool = False) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    A text is split at line feeds; a line's key is the line without white space at its
    ends and with A-Z in lower case. Keys of fewer than ``min_chars`` characters, such
    as that of an empty line, are never shared. Returns all columns of ``docs`` with the
    remaining lines as ``text``, ``n_lines`` (before) and ``n_dropped``; columns of these
    names give way. A null text is one empty line. Rows with one ``doc_id`` count as one
    document, and rows without any as one more. With ``copies_as_one``, all rows of equal
    text count as one document instead, so that copies do not make each other's lines shared.

    Only hashes and positions of lines are shuffled to find the shared ones; the texts
    move once, when the positions to drop meet their documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A document is told by its id and text, so repeated ids with other texts stay apart.
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    lines = (texts.select("doc_id", "text_hash", F.posexplode_outer("lines").alias("at", "line"))
             .select("doc_id", "text_hash", "at", F.btrim("line", F.lit(SPACES)).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc_id", "text_hash", "at", _hashes(small_letters(F.col("key"))).alias("h")))
    shared = settled(lines.select("h", "text_hash" if copies_as_one else "doc_id").distinct().groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= min_documents).select("h"))
    # ``shared`` is stored, so both sides are dealt anew and a line that most documents have is split.
    drops = (lines.join(shared, "h").groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_set("at")).alias("drops")))
    kept_columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = (docs.withColumn("_text", text).withColumn("_hash", F.xxhash64("_text")).alias("d")
              .join(drops.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))
                    & (F.col("_hash") == F.col("s.text_hash")), "left"))
    all_lines = F.split("_text", "\n")
    left = F.zip_with(all_lines, _marks(F.col("drops")), lambda line, gone: F.when(gone.isNull(), line))
    result = F.when(F.col("drops").isNull(), F.col("_text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[result.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns
                           if c == "text" or c in kept_columns],
                         F.size(all_lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines, dropped lines and a digest of what remains, for every document."""
    docs = read_input(spark, root, "documents", ["doc_id", "text"])
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
