"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is evaluated once on the measures; the
outcome is one number whose bits name the failed rules. What to reject is then a
matter of versioned policies, which are masks over those bits, and the effect of
leaving a rule out follows from counts per bit pattern, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablekit.llm.shared import stored
from tablekit.llm.words import Words, row_slices, text_buffer
from tablekit.sources.tables import read_input

#: What is measured on each text, all whole numbers.
#: words; code points in words; characters of ``#*$%&|<>``; lines with a word that
#: equal an earlier line; words in runs of eight that occur twice or more in the
#: text; lines with a word; ASCII letters; capital ASCII letters.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals")

RUN = 8  # words in a run that counts as repeated

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(0x61, 0x7B))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each row's range."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their key with another entry of the same row, and which
    of them have an earlier one."""
    order = np.lexsort((np.arange(len(keys)), keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return shared, later


def measures_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """All ``MEASURES`` of a text column (null counts as empty)."""
    data, rows = text_buffer(texts)
    words = Words(texts)
    n_words = np.diff(words.bounds)

    runs, run_bounds = words.windows(RUN)
    row_of_run = np.repeat(np.arange(len(texts)), np.diff(run_bounds))
    shared, _ = _repeats(runs, row_of_run)
    first_word = (np.arange(len(runs)) - run_bounds[row_of_run] + words.bounds[row_of_run])[shared]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, first_word, 1)
    np.add.at(edges, first_word + RUN, -1)
    repeated = np.cumsum(edges)[:-1] > 0

    lines = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    row_of_line = pc.list_parent_indices(lines).to_numpy()
    codes = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(codes.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = codes.indices.to_numpy()
    told = has_word[codes] if len(codes) else np.zeros(0, bool)
    _, earlier = _repeats(codes[told], row_of_line[told])

    word_rows = np.append(words.starts, len(words.data))[words.bounds]
    points = (words.data & 0xC0) != 0x80  # every character but one space after each word
    return {
        "n_words": n_words,
        "word_chars": _per_row(points, word_rows) - n_words,
        "n_symbols": _per_row(_SYMBOL[data], rows),
        "n_dup_lines": np.bincount(row_of_line[told][earlier], minlength=len(texts)),
        "n_repeat_words": _per_row(repeated, words.bounds),
        "n_lines": np.bincount(row_of_line[told], minlength=len(texts)),
        "n_letters": _per_row(_LETTER[data], rows),
        "n_capitals": _per_row(_CAPITAL[data], rows),
    }


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with the measures of each text.

    A null text measures as an empty one. A column of ``docs`` that has the name of a
    measure gives way to it.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in MEASURES]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_measured_text"))
    schema = StructType([docs.schema[c] for c in kept] + [StructField(m, LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, last in row_slices(texts):
                found = measures_of(texts.slice(first, last - first))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(found[m].astype(np.int64)) for m in MEASURES],
                    names=kept + list(MEASURES))

    return source.mapInArrow(run, schema)


#: Rules by name, each true where a text fails it. A rule's place is its bit, so new
#: rules are added at the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_runs": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 2 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "n_letters >= 20 and 100 * n_capitals > 60 * n_letters",
    "short_words": "10 * word_chars < 15 * n_words",
    "long_words": "word_chars > 30 * n_words",
}

#: Rejecting rules by version. A version never changes once results carry its name.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_runs"),
    "v1": tuple(RULES),
}


def ledger(measured: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add ``failed_rules``: bit ``i`` is set where the ``i``-th rule fails."""
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def mask(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES,
         rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy rejects by."""
    names = list(rules)
    return sum(1 << names.index(rule) for rule in policies[policy])


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES,
           rules: Mapping[str, str] = RULES) -> Column:
    """Whether a row of a ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy, policies, rules))) == 0


def ablations(entries: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each policy and rule of it: documents and words the rule fails, and those
    that only this rule rejects, which would be kept without it.

    The rows are first counted by bit pattern, of which there are few, so the ledger
    is read once for all policies.
    """
    patterns = entries.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("documents"),
                                                   F.sum("n_words").alias("words"))
    names = list(rules)
    pairs = [F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"),
                      F.lit(mask(p, policies, rules)).cast("long").alias("mask"),
                      F.lit(1 << names.index(r)).cast("long").alias("bit"))
             for p in policies for r in policies[p]]
    rejected = F.col("failed_rules").bitwiseAND(F.col("pair.mask"))
    fails, alone = rejected.bitwiseAND(F.col("pair.bit")) != 0, rejected == F.col("pair.bit")
    return (patterns.select("*", F.explode(F.array(*pairs)).alias("pair"))
            .groupBy("pair.policy", "pair.rule")
            .agg(F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failed_documents"),
                 F.sum(F.when(fails, F.col("words")).otherwise(0)).alias("failed_words"),
                 F.sum(F.when(alone, F.col("documents")).otherwise(0)).alias("regained_documents"),
                 F.sum(F.when(alone, F.col("words")).otherwise(0)).alias("regained_words")))


def stored_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, measures and failure bits of every text, written to the shared folder.
    Policies and their ablations are read off it; the texts are not needed again."""
    return stored(ledger(measure(docs, keep=["doc_id"])), "quality-ledger")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, failure bits and verdict of every document."""
    entries = stored_ledger(read_input(spark, root, "documents", ["doc_id", "text"]))
    return entries.select("doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"),
                          passes("v1").alias("kept"), "failed_rules")


def rule_ablations(spark: SparkSession, root: str) -> DataFrame:
    """What each rule of each policy rejects, and what it alone rejects, of all documents."""
    return ablations(stored_ledger(read_input(spark, root, "documents", ["doc_id", "text"])))
