"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on, with the
columns of ``documents``; the last returns where each piece of a document is packed.
Between stages the documents are written to the cluster's shared folder.

Null and empty texts fail the quality rules. Repeated rows count as copies of each other.
Columns of the input may have any names: a stage sees only those that it works on, and the
others travel beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import line_dedup, near_duplicates, packing, quality_ledger, source_mix
from tablekit.llm.shared import stored
from tablekit.sources.tables import read_input


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``, and all others in one named ``others``."""
    return docs.select(*used, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"))


def together(df: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, from what a stage made of ``apart(docs, *used)``."""
    return df.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no rule of the policy ``v1`` rejects."""
    entries = quality_ledger.ledger(quality_ledger.measure(apart(docs, "text")))
    return together(entries.where(quality_ledger.passes("v1")), docs, "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that ten or more different texts share. Those of which no
    word is left go; ``n_chars``, where there is one, counts what remains. Copies of a text count once: they are
    left to the next stage, which keeps one of them."""
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    left = line_dedup.drop_shared_lines(apart(docs, *used), copies_as_one=True).where(F.col("text").rlike(source_mix.WORD))
    return together(left.withColumns({c: F.char_length("text").cast("long") for c in used[2:]}), docs, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    used = ("doc_id", "text")
    return together(near_duplicates.without_near_duplicates(apart(docs, *used)), docs, *used)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    used = ("doc_id", "source", "text")
    mixed = source_mix.mix(apart(docs, *used)).where("copies > 0")
    return together(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 token ids."""
    return packing.pack_tokens(docs, packing.vocabulary_file())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another, on the ``documents`` under ``root``."""
    docs = read_input(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
