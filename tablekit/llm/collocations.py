"""Collocations: phrases that occur more often than their parts suggest.

Texts are dealt to shards. Each shard indexes its words in both reading directions
(suffixes sorted by their first words, and the Burrows-Wheeler transform of word ids). A
phrase is an interval of either index; extending it by a word on one side finds the
narrower interval in both, for all phrases of one length at once. So a shard lists all its
phrases up to a length with their counts.

To add up the shards, every phrase has a part, told by a hash. A shard packs the phrases of
a part into one row, so few rows are shuffled; and as it names a phrase only once, parts are
alike in size however common a phrase is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.shared import settled
from tablekit.llm.words import mixed, row_slices, text_buffer
from tablekit.operators.ordered import top_n_per_group
from tablekit.sources.tables import read_input

SHARD_WORDS = 1 << 20  # words indexed together
PART_BYTES = 8 << 20  # bytes of text for each part of the phrases
PARTS = 64  # of a language's phrases, when the best are sought
PACKED = "lang string, part int, phrases string, counts binary"

_SPACE = np.isin(np.arange(256), [0x20, 0x09])
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])  # ends a piece of text


def _sorted_places(values: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2^31."""
    return (np.sort((values.astype(np.int64) << 32) | np.arange(len(values))) & 0xFFFFFFFF).astype(np.int32)


class Direction:
    """Index of a sequence of word ids in reading order: ``before`` holds, in the order of
    the suffixes' first ``depth`` words, the word before each suffix."""

    def __init__(self, ids: np.ndarray, depth: int):
        rank = ids.astype(np.int64)
        for length in range(1, depth):  # rank by one more word
            following = np.concatenate([ids[length:], np.zeros(length, ids.dtype)])
            order = _sorted_places(following)
            order = order[_sorted_places(rank[order])]
            changed = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
            rank[order] = np.concatenate([[0], np.cumsum(changed)])
        self.before = np.concatenate([[0], ids[:-1]]).astype(ids.dtype)[_sorted_places(rank)]
        self._step = np.empty(len(ids), dtype=np.int32)  # where each suffix lies once lengthened
        self._step[_sorted_places(self.before)] = np.arange(len(ids), dtype=np.int32)

    def longer(self, starts: np.ndarray, sizes: np.ndarray):
        """All intervals lengthened by each word before them: the number of the interval
        it came from, the word, its size, its start here and, counted from the start of
        the old interval, its start in the other direction."""
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        keys = (np.repeat(np.arange(len(sizes)), sizes) << 32) | self.before[places]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        parent, word = keys[first] >> 32, keys[first] & 0xFFFFFFFF
        size = np.diff(np.append(first, len(keys)))
        inside = word > 0
        return (parent[inside], word[inside], size[inside], self._step[places[order[first]]][inside],
                (first - (ends - sizes)[parent])[inside])


@dataclass
class Phrases:
    """Phrases of one length: their words, as columns, and their intervals."""

    words: list[np.ndarray]
    sizes: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


def phrases_of(ids: np.ndarray, longest: int) -> Iterator[Phrases]:
    """All phrases of 1 to ``longest`` words in ``ids``, where 0 ends a piece of text. They
    grow by a word to the left and to the right in turn."""
    forward, backward = Direction(ids, longest), Direction(ids[::-1], longest)
    counts = np.bincount(ids)
    starts = np.cumsum(counts) - counts
    words = np.flatnonzero(counts[1:]) + 1
    found = Phrases([words], counts[words], starts[words], starts[words])
    yield found
    for length in range(2, longest + 1):
        if not len(found.sizes):
            return
        if length % 2 == 0:
            parent, word, sizes, own, other = forward.longer(found.forward, found.sizes)
            found = Phrases([word, *(w[parent] for w in found.words)], sizes, own, found.backward[parent] + other)
        else:
            parent, word, sizes, own, other = backward.longer(found.backward, found.sizes)
            found = Phrases([*(w[parent] for w in found.words), word], sizes, found.forward[parent] + other, own)
        yield found


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some rows, whether a piece of text begins at each, and their rows."""
    data, rows = text_buffer(texts)
    data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    ends_piece = _BREAK[data]
    inside = ~(ends_piece | _SPACE[data])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_row = rows[:-1][np.diff(rows) > 0]
    begins[at_row] = inside[at_row]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(rows, starts, side="right") - 1
    piece = np.cumsum(ends_piece)[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(piece) != 0) | (np.diff(row) != 0)
    bounds = np.append((np.cumsum(inside) - 1)[starts], np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return words, new, row


def _shard_counts(shard: list[tuple], longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of a shard, and of all its words under an empty phrase, packed
    by language and part. Words of different languages are different words."""
    words = pa.chunked_array([x[0] for x in shard]).combine_chunks().dictionary_encode()
    langs = pa.chunked_array([x[2] for x in shard]).combine_chunks().dictionary_encode()
    new = np.concatenate([x[1] for x in shard])
    shard.clear()
    texts, number, lang_number = words.dictionary, words.indices.to_numpy(), langs.indices.to_numpy()
    totals = np.bincount(lang_number)
    hashes = np.fromiter(map(crc32, texts.cast(pa.large_binary()).to_pylist()), np.uint64, len(texts))
    known, number = np.unique(number.astype(np.int64) * len(totals) + lang_number, return_inverse=True)
    ids = np.zeros(len(new) + np.count_nonzero(new) + 1, dtype=np.int32)
    ids[np.arange(len(new)) + np.cumsum(new)] = number + 1
    word_of, lang_of = np.divmod(known, len(totals))

    def packed(lang: np.ndarray, part: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        key = lang * parts + part
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        bounds = np.append(first, len(key))
        lists = pa.LargeListArray.from_arrays(pa.array(bounds), phrases.take(pa.array(order)))
        numbers = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(8 * bounds), pa.py_buffer(counts[order])])
        return pa.record_batch([langs.dictionary.take(pa.array(key[first] // parts)).cast(pa.string()),
                                pa.array((key[first] % parts).astype(np.int32)),
                                pc.binary_join(lists, pa.scalar("\n", pa.large_string())).cast(pa.string()), numbers.cast(pa.binary())],
                               ["lang", "part", "phrases", "counts"])

    yield packed(np.arange(len(totals)), np.zeros(len(totals), np.int64), pa.repeat(pa.scalar("", pa.large_string()), len(totals)), totals)
    for found in phrases_of(ids, longest):
        if len(found.sizes):
            chosen = [word_of[w - 1] for w in found.words]
            part = np.zeros(len(found.sizes), dtype=np.uint64)
            for word in chosen:
                part = mixed(part + hashes[word])
            joined = pc.binary_join_element_wise(*(texts.take(pa.array(w)) for w in chosen), pa.scalar(" ", pa.large_string()))
            yield packed(lang_of[found.words[0] - 1], (part % np.uint64(parts)).astype(np.int64), joined, found.sizes.astype(np.int64))


def _added_up(least: int):
    """Sums the counts of one language's phrases of one part over all shards."""
    def add(table: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(table.column("phrases").combine_chunks().cast(pa.large_string()), "\n").flatten().dictionary_encode()
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.int64)
        totals = np.zeros(len(phrases.dictionary), dtype=np.int64)
        np.add.at(totals, phrases.indices.to_numpy(), counts)
        empty = pc.equal(phrases.dictionary, "").to_numpy(zero_copy_only=False)
        kept = np.flatnonzero((totals >= least) | empty)
        return pa.table({"lang": pa.repeat(table.column("lang")[0], len(kept)),
                         "phrase": phrases.dictionary.take(pa.array(kept)).cast(pa.string()), "count": totals[kept]})

    return add


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, phrase, count`` of all phrases of at most ``longest`` words that occur at
    least ``least`` times in a language, overlaps included, and the number of all words of
    each language under the phrase ''.

    A-Z count as small letters. Phrases end at ``.,;:!?`` and line ends; words are parted
    by spaces and tabs. A null ``lang`` is ``und``; a null text is empty. Rows count as
    often as they are there. Other columns play no part.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            for first, last in row_slices(batch.column(0)):
                words, new, row = _words(batch.column(0).slice(first, last - first))
                langs = batch.column(1).slice(first, last - first).take(pa.array(row))
                if held and held + len(words) > SHARD_WORDS:
                    yield from _shard_counts(shard, longest, parts)
                    held = 0
                if len(words):
                    shard.append((words, new, langs))
                    held += len(words)
        if shard:
            yield from _shard_counts(shard, longest, parts)

    rows = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(count, PACKED)
    return rows.groupBy("lang", "part").applyInArrow(_added_up(least), "lang string, phrase string, count long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int | None = None) -> DataFrame:
    """Phrases of 2 to ``longest`` words with ``a`` >= ``least`` occurrences, scored at their
    weakest cut: ``score`` is 1,000,000 a² / (l r), rounded down, where ``l`` and ``r`` count
    the parts left and right of the cut, and ``n`` all words of the language.

    A phrase is left out if a longer one that holds it makes up ``covered`` percent of its
    occurrences. See ``phrase_counts`` for words, nulls and repeated rows. All arithmetic is
    exact. With ``best``, only so many of each language are returned, with their ``rank``: by
    falling score, then occurrences, then by name.
    """
    counts = settled(phrase_counts(docs, longest, least))
    candidates = counts.where(F.contains("phrase", F.lit(" "))).select(
        "lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    length = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, length), " ").alias("right"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"above": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "below": l * r})
    weakest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    inner = candidates.where(length > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), length - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), length - F.col("size") + 1),
        lambda at: F.array_join(F.slice("words", at, F.col("size")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    totals = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    found = (weakest.join(longer, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    ranks = []
    if best is not None:
        # First within parts of a language, so that no task sees all its phrases.
        order, ranks = [F.desc("score"), F.desc("a"), F.asc("phrase")], ["rank"]
        parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
        found = settled(top_n_per_group(top_n_per_group(parts, ["lang", "part"], order, best), ["lang"], order, best))
    return found.join(totals, "lang").select("lang", *ranks, "phrase", "a", "l", "r", "n", "score")


def leading_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_input(spark, root, "documents", ["text", "lang"]), best=2000)
