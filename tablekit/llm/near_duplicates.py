"""Grouping documents whose sets of five-word runs overlap by three quarters.

Candidates come from minimum hashes in tensored bands: each document has two small
collections of keys, and every pair of a left and a right key names a table cell. That
gives the cells of many independent tables for about the square root of their hashes.
Documents that share a cell are compared on their full sets.

A cell of many documents is never expanded into pairs. Its documents are only compared
with the one that shares most cells with others, which is likely the text that the rest
were copied from. What is linked becomes one component.

Links that this leaves out are then found exactly. Two sets can only overlap enough if
they have a run in common among the rarest of each, and if from that run on either has
enough runs left. All documents of different components for which this holds are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.shared import settled, stored
from tablekit.llm.words import Words, mixed, row_slices
from tablekit.sources.tables import read_input

WIDTH = 5  # words in a run
KEYS = 16  # in each of the two collections
HASHES = 3  # in a key
COUNTS = 256  # parts of the hash range, for each of which a set's runs are counted
SIZE_CLASSES = 20  # for sizes that differ by a factor of e
SIMILARITY = 75  # least percentage of common runs among all runs of two documents

_NO_ID = (1 << 63) - 1  # stands for a missing doc_id and sorts last


def _seeds(count: int) -> np.ndarray:
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each row as ascending 64-bit hashes, and each row's range.
    A text of fewer words has them all as one run; one without words has none."""
    runs, bounds = Words(texts, lower=True).windows(WIDTH, whole_if_shorter=True)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    return runs[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _keys(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All keys of each set that begins at ``starts``, a column per key."""
    keys = np.zeros((len(starts), 2 * KEYS), dtype=np.uint64)
    for number, seed in enumerate(_seeds(2 * KEYS * HASHES)):
        least = np.minimum.reduceat((runs ^ seed) * seed, starts)
        keys[:, number // HASHES] = mixed(keys[:, number // HASHES] + least + np.uint64(number))
    return keys


def sketches(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``text_hash``, the size of its set as
    ``n_shingles``, 128 bits that stand for the set (``a``, ``b``) and its ``left`` and
    ``right`` keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(batch.column("text")):
                part = batch.slice(first, last - first)
                runs, bounds = text_sets(part.column("text"))
                sizes = np.diff(bounds)
                full = sizes > 0
                keys = np.zeros((len(part), 2 * KEYS), dtype=np.uint64)
                prints = np.zeros((2, len(part)), dtype=np.uint64)
                if full.any():
                    starts = bounds[:-1][full]
                    keys[full] = _keys(runs, starts)
                    prints[0, full] = np.add.reduceat(runs, starts)
                    prints[1, full] = np.add.reduceat(mixed(runs + np.uint64(1)), starts)
                places = pa.array(np.arange(len(part) + 1, dtype=np.int32) * KEYS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(sizes),
                     *(pa.array(p.view(np.int64)) for p in prints),
                     *(pa.ListArray.from_arrays(places, pa.array(np.ascontiguousarray(side).view(np.int64).reshape(-1)))
                       for side in (keys[:, :KEYS], keys[:, KEYS:]))],
                    names=["doc_id", "text_hash", "n_shingles", "a", "b", "left", "right"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, a long, b long, left array<long>, right array<long>")


def _counts(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many runs of each set lie in each part of the hash range, as bytes; 255 stands
    for that many or more."""
    rows = len(bounds) - 1
    part = (runs >> np.uint64(56)).astype(np.int64) + np.repeat(np.arange(rows) * COUNTS, np.diff(bounds))
    return np.minimum(np.bincount(part, minlength=rows * COUNTS), 255).astype(np.uint8)


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, its full set as binary ``runs`` and their ``counts``, read from one
    document that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(batch.column("text")):
                runs, bounds = text_sets(batch.column("text").slice(first, last - first))
                places = np.arange(last - first + 1) * COUNTS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(first, last - first),
                     *(pa.Array.from_buffers(pa.binary(), last - first,
                                             [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
                       for ends, values in ((bounds * 8, runs), (places, _counts(runs, bounds))))],
                    names=["node", "runs", "counts"])

    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.join(nodes.select("id", "text_hash", "node"), ["id", "text_hash"]).select("node", "text") \
        .mapInArrow(run, "node long, runs binary, counts binary").dropDuplicates(["node"])


def may_be_linked(x: np.ndarray, y: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets with the counts ``x`` and ``y``, a row for each pair, can overlap
    enough: they have no more runs in common than the smaller counts add up to."""
    common = np.minimum(x, y)
    most, total = common.sum(axis=1, dtype=np.int64), x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64)
    return (100 * most >= similarity * (total - most)) | (x == 255).any(axis=1) | (y == 255).any(axis=1)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs ``one, two`` with that column of both as ``x`` and ``y``."""
    return (pairs.join(sets.select(F.col("node").alias("one"), F.col(column).alias("x")), "one")
            .join(sets.select(F.col("node").alias("two"), F.col(column).alias("y")), "two")
            .select("one", "two", "x", "y"))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``one, two`` whose full sets overlap enough. The sets are only
    fetched for pairs whose counts leave that open."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint8).reshape(-1, COUNTS)
                    for side in ("x", "y"))
            yield batch.select(["one", "two"]).filter(pa.array(may_be_linked(x, y, similarity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(len(batch), dtype=bool)
            for at, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[place] == y).sum())
                kept[at] = 100 * common >= similarity * (len(x) + len(y) - common)
            yield batch.select(["one", "two"]).filter(pa.array(kept))

    left = _with_both(pairs, sets, "counts").mapInArrow(possible, "one long, two long")
    return _with_both(left, sets, "runs").mapInArrow(run, "one long, two long")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes in ``links`` (``one, two``): two nodes have the
    same component if links lead from one to the other.

    Each pass joins every node to that neighbour, or itself, which comes first in an
    order, and goes on with the links between what was joined. The first order is by
    number of links, so that nodes around a common one are joined at once. The others are
    random: passes grow with the logarithm of the nodes, not with the length of chains.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.select("one", "two").union(edges.select(F.col("two").alias("one"), F.col("one").alias("two")))

    edges = settled(both_ways(links.where("one != two")).distinct())
    labels = settled(both_ways(links).select(F.col("one").alias("node")).distinct()
                     .withColumn("component", F.col("node")))
    turn = 0
    while not edges.isEmpty():
        if turn == 0:
            # Spark splits the links of a frequent node in a join with stored rows only.
            degrees = stored(edges.groupBy("two").agg(F.count(F.lit(1)).alias("n")), "degrees")
            near, own = edges.join(degrees, "two"), F.count(F.lit(1))
        else:
            near, own = edges.withColumn("n", F.lit(0)), F.first(F.lit(0))
        other = F.struct((-F.col("n")).cast("long").alias("n"), F.xxhash64(F.lit(turn), "two").alias("h"))
        itself = F.struct((-F.col("own")).cast("long").alias("n"), F.xxhash64(F.lit(turn), "one").alias("h"))
        chosen = stored(near.groupBy("one").agg(F.min(other).alias("least"), F.min_by("two", other).alias("to"),
                                                own.alias("own"))
                        .where(F.col("least") < itself).select("one", "to"), "chosen")
        renamed = chosen.withColumnRenamed("one", "component")
        labels = settled(labels.join(renamed, "component", "left")
                         .select("node", F.coalesce("to", "component").alias("component")))
        other = chosen.select(F.col("one").alias("two"), F.col("to").alias("to2"))
        edges = settled(edges.join(chosen, "one", "left").join(other, "two", "left")
                        .select(F.coalesce("to", "one").alias("one"), F.coalesce("to2", "two").alias("two"))
                        .where("one != two").distinct())
        turn += 1
    return labels


def _cells(nodes: DataFrame) -> DataFrame:
    """``cell, node, size`` for all table cells whose left key more than one node has."""
    left = nodes.select("node", F.explode("left").alias("key"))
    shared = settled(left.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    return (left.join(shared, "key").join(nodes.select("node", "n_shingles", "right"), "node")
            .select("node", F.col("n_shingles").alias("size"), "key", F.explode("right").alias("other"))
            .select(F.xxhash64("key", "other").alias("cell"), "node", "size"))


def _likely_pairs(cells: DataFrame, labels: DataFrame, similarity: int) -> DataFrame:
    """Each node of a cell with that of the cell which has the most ``company``."""
    members = stored(cells.join(labels, "node").select("cell", "node", "size", "company"), "members")
    heads = members.groupBy("cell").agg(F.min(F.struct((-F.col("company")).alias("place"), "node", "size")).alias("head"))
    low, high = F.least("size", "head.size"), F.greatest("size", "head.size")
    return (members.join(stored(heads, "heads"), "cell")
            .where((F.col("node") != F.col("head.node")) & (100 * low >= similarity * high))
            .select(F.least("node", "head.node").alias("one"), F.greatest("node", "head.node").alias("two")).distinct())


def _rarest_runs(sets: DataFrame, similarity: int) -> DataFrame:
    """``run, node, size, rest``: those runs of each set, rarest first, one of which it has
    in common with any set that it is linked with. ``rest`` counts the runs from there on
    that other sets have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, runs in zip(batch.column("node").to_pylist(), batch.column("runs")):
                runs = np.frombuffer(runs.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), node)),
                                                  pa.array(np.full(len(runs), len(runs)))], names=["run", "node", "size"])

    runs = sets.select("node", "runs").mapInArrow(run, "run long, node long, size long")
    shared = settled(runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Runs that no other set has come first in the order and need not be kept.
    ordered = (runs.join(shared, "run").groupBy("node", "size")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs")))
    return (ordered.where(100 * F.size("runs") >= similarity * F.col("size"))
            .select("node", "size", F.size("runs").alias("all"), F.posexplode("runs").alias("at", "run"))
            .select("run.run", "node", "size", (F.col("all") - F.col("at")).alias("rest"))
            .where(100 * F.col("rest") >= similarity * F.col("size")))


def _open_pairs(rarest: DataFrame, labels: DataFrame, similarity: int, all_pairs: bool) -> DataFrame:
    """Pairs of nodes of different components that can be linked by what ``rarest`` tells:
    all of them, or only those with the smallest set that has a run.

    Documents around one passage are linked with the smallest of them if with any, so
    after those pairs few are left.
    """
    known = rarest.join(labels.select("node", "component"), "node")
    parts = known.groupBy("run", "component").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("size", "node", "rest")).alias("least"))
    mixed_runs = settled(parts.groupBy("run").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", "n").alias("main"),
                                                  F.min(F.struct("least.*", "component")).alias("least"))
                         .where("parts > 1").drop("parts"))
    members = stored(known.join(mixed_runs, "run").select("run", "node", "size", "rest", "component", "main", "least"), "members")
    if all_pairs:
        return _pairs_by_size(members, similarity)
    size, rest = F.col("least.size"), F.least("rest", "least.rest")
    low, high = F.least("size", size), F.greatest("size", size)
    enough = similarity * (low + high) <= (100 + similarity) * rest
    return (members.where((F.col("component") != F.col("least.component")) & (100 * low >= similarity * high) & enough)
            .select(F.least("node", "least.node").alias("one"), F.greatest("node", "least.node").alias("two")).distinct())


def _pairs_by_size(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs of the nodes of a run, in different components, whose sizes allow a link.

    The smaller set of a pair names the sizes that its partner may have: two sets are only
    linked if ``rest`` covers enough of both. Sizes are joined by classes, so the nodes of
    a frequent run meet few others. Those of its largest ``main`` component do not meet
    each other.
    """
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) * SIZE_CLASSES)

    in_main = F.col("component") == F.col("main")
    most = F.least(F.floor((100 + similarity) * F.col("rest") / similarity) - F.col("size"),
                   F.floor(100 * F.col("size") / similarity))
    smaller = (members.withColumn("most", most).where("most >= size")
               .withColumn("class", F.explode(F.sequence(size_class(F.col("size")), size_class(F.col("most")))))
               .withColumn("with_main", F.explode(F.when(in_main, F.array(F.lit(False)))
                                                  .otherwise(F.array(F.lit(False), F.lit(True)))))
               .select("run", "class", "with_main", F.col("node").alias("one"), F.col("size").alias("size1"), "most",
                       F.col("component").alias("component1")))
    larger = members.select("run", size_class(F.col("size")).alias("class"), in_main.alias("with_main"),
                            F.col("node").alias("two"), F.col("size").alias("size2"), "rest",
                            F.col("component").alias("component2"))
    in_order = (F.col("size1") < F.col("size2")) | ((F.col("size1") == F.col("size2")) & (F.col("one") < F.col("two")))
    return (smaller.join(larger, ["run", "class", "with_main"])
            .where(in_order & (F.col("component1") != F.col("component2")) & (F.col("size2") <= F.col("most"))
                   & (similarity * (F.col("size1") + F.col("size2")) <= (100 + similarity) * F.col("rest")))
            .select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct())


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` with one component for all that ``links`` connect."""
    ends = (links.join(labels.select(F.col("node").alias("one"), F.col("component").alias("c1")), "one")
            .join(labels.select(F.col("node").alias("two"), F.col("component").alias("c2")), "two"))
    joined = components(ends.select(F.col("c1").alias("one"), F.col("c2").alias("two")))
    return settled(labels.join(joined.select(F.col("node").alias("component"), F.col("component").alias("to")), "component", "left")
                   .select("node", F.coalesce("to", "component").alias("component")))


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash, chosen`` for each row of ``docs``.

    Two documents are linked if their sets (see ``text_sets``) have at least
    ``similarity`` percent of all their runs in common; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` tells the document that has it. Equal sets
    are always linked. Texts without words are linked with nothing. A row without an id
    is kept only if nothing it is linked with has one. Where ids repeat, ``chosen`` tells
    the one text that stands for its component.
    """
    found = stored(sketches(docs), "sketches")
    identifier = F.coalesce("doc_id", F.lit(_NO_ID))
    nodes = settled(found.where("n_shingles > 0").groupBy("a", "b", "n_shingles")
                    .agg(F.min(identifier).alias("id"), F.min_by("text_hash", identifier).alias("text_hash"),
                         F.first("left").alias("left"), F.first("right").alias("right"))
                    .withColumn("node", F.monotonically_increasing_id()))
    cells = stored(_cells(nodes), "cells")
    many = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = stored(cells.join(settled(many), "cell"), "shared-cells")
    labels = settled(cells.groupBy("node").agg(F.sum("n").alias("company")).withColumn("component", F.col("node")))
    sets = stored(_sets(docs, nodes.join(labels, "node", "left_semi")), "sets")
    labels = _joined(labels, settled(_linked(settled(_likely_pairs(cells, labels, similarity)), sets, similarity)))
    rarest = stored(_rarest_runs(sets, similarity), "rarest-runs")
    for all_pairs in (False, True):
        pairs = settled(_open_pairs(rarest, labels, similarity, all_pairs))
        labels = _joined(labels, settled(_linked(pairs, sets, similarity)))

    placed = nodes.select("node", "a", "b", "n_shingles", "id", "text_hash").join(labels, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("least"), F.min_by("text_hash", "id").alias("its_text"))
    groups = settled(placed.join(smallest, "component").select("a", "b", "n_shingles", "least", "its_text"))
    alone = F.col("least").isNull()  # a text without words
    component = F.when(alone, F.col("doc_id")).when(F.col("least") != _NO_ID, F.col("least"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (found.select("doc_id", "text_hash", "a", "b", "n_shingles").join(groups, ["a", "b", "n_shingles"], "left")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_hash",
                    (kept & (alone | (F.col("text_hash") == F.col("its_text")))).alias("chosen")))


def without_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest
    ``doc_id``. Of rows repeated as a whole, one stays; texts without words all do."""
    chosen = stored(near_duplicate_groups(docs, similarity).where("chosen"), "chosen")
    left = docs.withColumn("_hash", F.xxhash64("text")).alias("d").join(
        chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("_hash") == F.col("c.text_hash")),
        "left_semi")
    repeated = chosen.where("n_shingles > 0").groupBy("doc_id", "text_hash").count().where("count > 1")
    if not repeated.isEmpty():
        # Only then is it worth comparing the rows that are left.
        wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
        left = left.where(~wordless).dropDuplicates(["doc_id", "_hash"]).unionByName(left.where(wordless))
    return left.drop("_hash")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_input(spark, root, "documents", ["doc_id", "text"])).drop("text_hash", "chosen")
