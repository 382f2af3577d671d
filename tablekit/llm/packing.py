"""Packing documents into training sequences of a fixed length.

Only lengths matter for a packing, and there are no more different lengths than a
sequence has places. The packing is therefore planned on the number of pieces of
each length, a table of bounded size whatever the corpus, and the pieces then take
the planned places by their rank among the pieces of their length.

The plan is best-two-fit: a sequence is filled greedily with the longest piece that
fits; then its shortest piece gives way to two others that together fill the room it
leaves, and the gap, more tightly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.shared import settled
from tablekit.llm.token_ids import ByteEncoder, encoder
from tablekit.llm.words import row_slices
from tablekit.sources.tables import read_input

SEQUENCE_LENGTH = 2048
END_ID = 0  # follows each document

PIECES_SCHEMA = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's ids and ``end_id``, as pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0, the
    document's ids before it, its own number of ids, and these as little-endian
    unsigned 32-bit numbers. Only a document longer than ``capacity`` is cut; all its
    pieces but the first are full. A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ByteEncoder, vocabulary).encode
        for batch in batches:
            keys, texts = batch.columns
            for first, last in row_slices(texts):
                ids, bounds = encode(texts.slice(first, last - first))
                flat = np.insert(ids, bounds[1:], end_id).astype("<u4")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(last - first), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                shorter = (sizes - (pieces - 1) * capacity)[row]  # the first piece of the document
                length = np.where(number == 0, shorter, capacity)
                start = np.where(number == 0, 0, shorter + (number - 1) * capacity)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                yield pa.RecordBatch.from_arrays([
                    keys.slice(first, last - first).take(pa.array(row)), pa.array(number.astype(np.int32)),
                    pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)),
                                                                  pa.py_buffer(flat)]),
                ], names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES_SCHEMA}")


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences for ``counts[n]`` pieces of each length ``n``: lengths in a sequence
    and how many sequences are filled so. The last index is a sequence's length.

    A filling is repeated for as long as its pieces last, so the steps do not grow
    with the counts.
    """
    capacity, left, found = len(counts) - 1, np.array(counts, dtype=np.int64), []
    lengths = np.arange(capacity + 1)

    def longest(used: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(left > used, lengths, 0))

    while left[1:].any():
        used, filling, gap = np.zeros_like(left), [], capacity
        below = longest(used)
        while fitting := int(below[gap]):
            times = min(gap // fitting, int(left[fitting]))
            filling += [fitting] * times
            used[fitting] += times
            gap -= fitting * times
            below = longest(used)
        if gap:
            last = filling[-1]
            room, free = gap + last, left - used
            larger = np.flatnonzero(free[:room] > 0)
            other = below[np.minimum(room - larger, np.where(free[larger] > 1, larger, np.maximum(larger - 1, 0)))]
            total = np.where(other > 0, larger + other, 0)
            if len(total) and total.max() > last:
                best = int(total.argmax())
                used[last] -= 1
                pair = [int(larger[best]), int(other[best])]
                np.add.at(used, pair, 1)
                filling = sorted(filling[:-1] + pair, reverse=True)
        held = used > 0
        times = int((left[held] // used[held]).min())
        left -= used * times
        found.append((filling, times))
    return found


def _places(fillings: list[tuple[list[int], int]], capacity: int) -> dict[str, np.ndarray]:
    """The planned places by length and rank: pieces of one length that stand side by
    side in a filling form one entry."""
    entries, taken, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for filling, times in fillings:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            beside = filling.count(length)
            entries.append((length, taken[length], beside, sequence, offset))
            taken[length] += beside * times
            offset += beside * length
        sequence += times
    entries.sort()
    return dict(zip(("length", "rank", "beside", "sequence", "offset"),
                    np.array(entries, dtype=np.int64).reshape(-1, 5).T))


def pack(pieces: DataFrame, order: Sequence[str], capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` where it stands there.

    ``pieces`` has a whole number ``length`` from 1 to ``capacity``. ``order`` tells
    pieces of equal length apart; rows equal in it are interchangeable. Pieces of one
    length are ranked in buckets, so a length that most pieces have is no bottleneck.
    """
    spark = pieces.sparkSession
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = settled(pieces.drop("sequence_id", "offset")
                     .withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")))
    in_bucket = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in in_bucket.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # a row per length
        counts[row.length] = row.n
    places = _places(plan(counts), capacity)

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    ranked = (pieces.withColumn("_rank", F.row_number().over(
                  Window.partitionBy("length", "_bucket").orderBy(*order)))
              .join(in_bucket.select("length", "_bucket", before.alias("_before")), ["length", "_bucket"])
              .select(*[c for c in pieces.columns if c != "_bucket"],
                      (F.col("_before") + F.col("_rank") - 1).alias("_rank")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            # Places are sorted by length and rank; 2**40 ranks of a length keep them apart.
            at = np.searchsorted(places["length"] * (1 << 40) + places["rank"], length * (1 << 40) + rank,
                                 side="right") - 1
            within = rank - places["rank"][at]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [
                pa.array(places["sequence"][at] + within // places["beside"][at]),
                pa.array(places["offset"][at] + within % places["beside"][at] * length),
            ], names=batch.schema.names[:-1] + ["sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each packed sequence, for pieces that still carry their ``ids``."""
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
                    .alias("ids")))


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_tokens(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack the pieces of all documents. Each piece is told by its place in its document
    and the CRC-32 of its ids, so the packing can be checked against a token store."""
    pieces = token_pieces(docs, vocabulary, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, ["doc_id", "piece", "start", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 ids."""
    return pack_tokens(read_input(spark, root, "documents"), vocabulary_file())
