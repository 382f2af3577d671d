"""Token ids in compact binary files.

Ids are written with a canonical Huffman code whose lengths follow from the counts of
all ids in the data set and are at most 16 bits, so a decoder looks up the next 16
bits in one table. A file is a header and independent blocks:

* header: ``TKHUF01\\n``, then the number of ids in the vocabulary and of bytes that
  follow (unsigned 32-bit), then each id's code length, a byte each, deflated. The
  lengths alone give the codes.
* block: numbers of documents, ids, checkpoints and 32-bit words (unsigned 32-bit);
  per document its key (signed 64-bit), whether it has one (a byte) and its number of
  ids (unsigned 64-bit); the bit offset of every 256th id (unsigned 32-bit); the bits,
  in big-endian words.

All other numbers are little-endian. The checkpoints let a reader start inside a block,
and let this one decode all stretches between them side by side.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.shared import file_system, new_file, new_folder, settled, stored
from tablekit.llm.token_ids import WordEncoder, encoder
from tablekit.llm.words import row_slices
from tablekit.sources.tables import read_input

MAGIC = b"TKHUF01\n"
LONGEST = 16  # bits of a code
STRETCH = 256  # ids between two checkpoints
BLOCK_IDS = 1 << 20  # a block ends after the document that reaches this many
END_ID = 1  # follows each document


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code: the shortest total for these counts with no code longer
    than ``longest``; 0 for ids that do not occur. (Package-merge.)"""
    order = np.flatnonzero(counts)
    order = order[np.argsort(counts[order], kind="stable")]
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    if len(order) > 1 << longest:
        raise ValueError(f"{len(order)} ids do not fit codes of {longest} bits")
    weights = counts[order].astype(np.float64)
    level, is_single = weights, [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([weights, pairs])
        rank = np.argsort(level, kind="stable")
        level = level[rank]
        is_single.append(rank < len(weights))
    take = 2 * len(order) - 2
    for single in reversed(is_single):
        singles = int(single[:take].sum())
        lengths[order[:singles]] += 1  # the lightest ids come first on each level
        take = 2 * (take - singles)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (LONGEST - self.lengths[order])  # of a code among all 16-bit numbers
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = firsts >> (LONGEST - self.lengths[order])
        self._id = np.zeros(1 << LONGEST, dtype=np.uint32)
        self._id[:spans.sum()] = np.repeat(order, spans)
        self._bits = np.ones(1 << LONGEST, dtype=np.int64)
        self._bits[:spans.sum()] = np.repeat(self.lengths[order], spans)

    def write(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of some ids as 32-bit words, and the checkpoints."""
        bits = self.lengths[ids]
        starts = np.cumsum(bits) - bits
        words = np.zeros((int(starts[-1] + bits[-1]) >> 5) + 2 if len(ids) else 1, dtype=np.uint64)
        if len(ids):
            # A code lies in the 64 bits from the word it starts in; each word has a start.
            word = starts >> 5
            placed = self.codes[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4"), starts[::STRETCH].astype("<u4")

    def read(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids of a block, all its stretches at once."""
        padded = np.concatenate([words, np.zeros(STRETCH * LONGEST // 32 + 2, words.dtype)]).astype(np.uint64)
        windows = (padded[:-1] << np.uint64(32)) | padded[1:]
        at = checkpoints.astype(np.int64)
        ids = np.empty((min(STRETCH, count), len(at)), dtype=np.uint32)
        for step in range(len(ids)):
            following = (windows[at >> 5] >> (48 - (at & 31)).astype(np.uint64)) & np.uint64(0xFFFF)
            ids[step] = self._id[following]
            at += self._bits[following]
        return ids.T.reshape(-1)[:count]


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``, each document's token ids and ``end_id`` as little-endian
    unsigned 16-bit numbers (null text: only ``end_id``). The files' codes hold no more
    than 65,536 different ids either."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(WordEncoder, vocabulary).encode
        for batch in batches:
            keys, texts = batch.columns
            for first, last in row_slices(texts, 8 << 20):
                ids, bounds = encode(texts.slice(first, last - first))
                if len(ids) and ids.max() >= 1 << 16:
                    raise ValueError(f"{vocabulary} has ids over 65535")
                flat = np.insert(ids, bounds[1:], end_id).astype("<u2")
                ends = ((bounds + np.arange(len(bounds))) * 2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    keys.slice(first, last - first),
                    pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(flat)]),
                ], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def _flat_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column, one row after another, and each row's number of them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], "<u2")[offsets[0] // 2:offsets[-1] // 2], np.diff(offsets) // 2


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs, by id. One number per id reaches the caller."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            found = np.bincount(_flat_ids(batch.column(0))[0])
            if len(found) > len(counts):
                counts, found = found, counts
            counts[:len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write all rows of ``tokens`` to files in ``folder``, in ascending order of
    ``doc_id`` (null first) within and across files.

    Returns one row per file: ``file_no, path, start, n_ids``, where ``start`` is the
    number of ids in the files before it.
    """
    lengths = code_lengths(id_counts(tokens))
    # Rows with one id may be many; their contents spread them over ranges.
    ranged = (tokens.select("doc_id", "ids", F.xxhash64("ids").alias("tie"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            ids, sizes = _flat_ids(batch.column("ids"))
            ends, row = np.cumsum(sizes), 0
            while row < len(sizes):
                before = int(ends[row] - sizes[row])
                last = min(int(np.searchsorted(ends, before + BLOCK_IDS)) + 1, len(sizes))
                yield batch.column("doc_id").slice(row, last - row), ids[before:ends[last - 1]], sizes[row:last]
                row = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number, total = Code(lengths), TaskContext.get().partitionId(), 0
        path = f"{folder}/part-{number:06d}.tok"
        with new_file(path) as out:
            table = zlib.compress(lengths.tobytes())
            out.write(MAGIC + struct.pack("<2I", len(lengths), len(table)) + table)
            for keys, ids, sizes in blocks(batches):
                words, checkpoints = code.write(ids)
                out.write(struct.pack("<4I", len(sizes), len(ids), len(checkpoints), len(words)))
                out.write(keys.fill_null(0).to_numpy().astype("<i8").tobytes())
                out.write(keys.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
                out.write(sizes.astype("<u8").tobytes() + checkpoints.tobytes() + words.tobytes())
                total += len(ids)
        yield pa.RecordBatch.from_pydict({"file_no": [number], "path": [path], "n_ids": [total]})

    files = settled(ranged.mapInArrow(run, "file_no long, path string, n_ids long"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("file_no", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The blocks of an open file: keys, which of them are there, sizes and ids."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    n_ids, n_bytes = struct.unpack("<2I", stream.read(8))
    code = Code(np.frombuffer(zlib.decompress(stream.read(n_bytes)), np.uint8, n_ids))
    while head := stream.read(16):
        rows, count, checkpoints, words = struct.unpack("<4I", head)
        keys = np.frombuffer(stream.read(8 * rows), "<i8")
        there = np.frombuffer(stream.read(rows), np.uint8).astype(bool)
        sizes = np.frombuffer(stream.read(8 * rows), "<u8").astype(np.int64)
        at = np.frombuffer(stream.read(4 * checkpoints), "<u4")
        yield keys, there, sizes, code.read(np.frombuffer(stream.read(4 * words), ">u4"), at, count)


def read_files(files: DataFrame) -> DataFrame:
    """The documents of the files that ``write_files`` lists: ``doc_id``, ``start`` (ids
    of all documents before it) and ``ids`` as little-endian unsigned 32-bit numbers. A
    task reads a file, block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, inside = file_system(path)
                with store.open_input_stream(inside) as stream:
                    for keys, there, sizes, ids in read_blocks(stream):
                        ends = np.concatenate([[0], np.cumsum(sizes)])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys, mask=~there), pa.array(ends[:-1] + start),
                            pa.Array.from_buffers(pa.large_binary(), len(keys), [
                                None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary()),
                        ], names=["doc_id", "start", "ids"])
                        start += int(ends[-1])

    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to files, and tell from these files where
    each document starts, its number of ids and their CRC-32."""
    tokens = stored(tokenized(read_input(spark, root, "documents"), vocabulary_file()), "token-ids")
    files = write_files(tokens, new_folder(spark, "token-files"))
    return read_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                    F.crc32("ids").alias("ids_crc32"))
