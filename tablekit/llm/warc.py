"""Web archives (WARC 1.1): writing pages as captures and reading captures back.

A capture is a request, a response and a metadata record, tied together by
``WARC-Concurrent-To``. A page whose payload another page already has becomes a
``revisit`` record that holds the digest and length but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.shared import file_system, new_file, new_folder, settled
from tablekit.sources.tables import read_input

CAPTURED = "2024-01-01T00:00:00Z"  # date of captures that have none of their own
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20

RECORDS_SCHEMA = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, "
                  "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload`` (the html in UTF-8; null: empty), its SHA-1 as ``digest``, and
    ``first``: id and url of the page with the smallest id among those with an equal
    payload of at least ``least_bytes``, null where that is the page itself."""
    payload = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    shared = settled(payload.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                     .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
                          .alias("first"))
                     .where("n > 1").select("digest", "first.page_id", "first.url"))
    # ``shared`` is stored, so both sides are dealt anew and a digest that many pages have is split.
    first = F.when(F.col("s.digest").isNotNull() & ~F.col("p.page_id").eqNullSafe(F.col("s.page_id")),
                   F.struct("s.page_id", "s.url"))
    return payload.alias("p").join(shared.alias("s"), F.col("p.digest") == F.col("s.digest"), "left") \
        .select("p.*", first.alias("first"))


def _line(text: str) -> str:
    return text.replace("\r", "%0D").replace("\n", "%0A")


def _record(kind: str, name: str, block: bytes, headers: dict[str, str | None]) -> bytes:
    """One record, compressed on its own so that a reader can start at it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    text = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {CAPTURED}\r\n{head}"
            f"Content-Length: {len(block)}\r\n\r\n").encode()
    return squeeze.compress(text + block + b"\r\n\r\n") + squeeze.flush()


def _capture(name: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
             first: dict | None) -> Iterator[bytes]:
    """The records of one page."""
    ids = {kind: f"<urn:uuid:{hashlib.md5(f'{name}/{kind}'.encode()).hexdigest()}>"
           for kind in ("request", "response", "metadata")}
    target = None if url is None else _line(url)
    address = (target or "").partition("://")[2]
    host, slash, path = address.partition("/")
    common = {"WARC-Target-URI": target}
    yield _record("request", ids["request"], f"GET {slash or '/'}{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
                  common | {"WARC-Concurrent-To": ids["response"], "Content-Type": "application/http; msgtype=request"})
    headers = common | {"WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
                        "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {} if page_id is None else {"page_id": page_id}
    if first is None:
        yield _record("response", ids["response"], http + payload, headers)
    else:
        fields |= {"revisits_page_id": first["page_id"]}
        yield _record("revisit", ids["response"], http, headers | {
            "WARC-Profile": _REVISIT, "WARC-Refers-To-Date": CAPTURED,
            "WARC-Refers-To-Target-URI": None if first["url"] is None else _line(first["url"])})
    yield _record("metadata", ids["metadata"], "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode(),
                  common | {"WARC-Concurrent-To": ids["response"], "Content-Type": "application/warc-fields"})


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a capture for each row of ``pages`` (``page_id, url, html``) to archives in
    ``folder``, one for each task, and return their ``path`` and number of ``captures``.

    Rows repeated as a whole are captures of their own. A page without an id is one too,
    and revisits a page that has an id and the same payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, written = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    for record in _capture(f"{path}/{written}", *row):
                        out.write(record)
                    written += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "captures": [written]})

    return settled(with_first_copy(pages, least_bytes).select("page_id", "url", "payload", "digest", "first")
                   .mapInArrow(run, "path string, captures long"))


def records_of(stream) -> Iterator[dict]:
    """The records of an open archive, compressed or not."""
    buffered = io.BufferedReader(stream)
    lines = io.BufferedReader(gzip.GzipFile(fileobj=buffered)) if buffered.peek(2)[:2] == b"\x1f\x8b" else buffered
    while version := lines.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        headers: dict[str, list[str]] = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.lower(), []).append(value.strip())
        block = lines.read(int(headers["content-length"][0]))
        one = {name: values[0] for name, values in headers.items()}
        record = {"record_id": one.get("warc-record-id"), "record_type": one.get("warc-type"),
                  "concurrent_to": headers.get("warc-concurrent-to", []), "target_uri": one.get("warc-target-uri"),
                  "payload_digest": one.get("warc-payload-digest"), "payload_bytes": None, "payload": None, "fields": None}
        if record["record_type"] in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            told = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            if record["record_type"] == "response":
                # The digest is that of the bytes read, so damage shows.
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": f"sha1:{digest}"}
            elif told:
                record["payload_bytes"] = int(told[0])
        elif one.get("content-type") == "application/warc-fields":
            record["fields"] = [(k.strip(), v.strip()) for k, found, v in (
                x.partition(":") for x in block.decode("utf-8", "replace").splitlines()) if found]
        yield record


def read_records(archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` the rows name. A task reads an archive
    from start to end and holds a few megabytes of it."""
    kinds = {"concurrent_to": pa.list_(pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary(),
             "fields": pa.map_(pa.string(), pa.string())}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in
                        ("record_id", "record_type", "concurrent_to", "target_uri", "payload_digest",
                         "payload_bytes", "payload", "fields")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, inside = file_system(path)
                held, size = [], 0
                with store.open_input_file(inside) as stream:
                    for record in records_of(stream):
                        held.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORDS_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture with its ``request``, ``response`` (or revisit) and
    ``metadata`` records as nested columns, null where the archive lacks one.

    The records of a capture either name one record of it in ``WARC-Concurrent-To``, as
    most crawlers write them, or each names all others.
    """
    names = F.col("concurrent_to")
    key = (F.when(F.size(names) > 1, F.array_min(F.array_append(names, F.col("record_id"))))
           .otherwise(F.coalesce(F.try_element_at(names, F.lit(1)), F.col("record_id"))))
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kind = F.when(F.col("record_type") == "revisit", "response").otherwise(F.col("record_type"))
    return (records.groupBy(key.alias("capture_id"))
            .agg(*[F.first(F.when(kind == k, record), ignorenulls=True).alias(k)
                   for k in ("request", "response", "metadata")]))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives and tell from these what each capture holds."""
    archives = write_archives(read_input(spark, root, "pages"), new_folder(spark, "archives"))
    found = captures(read_records(archives).drop("payload", "target_uri"))
    return found.select(F.col("metadata.fields")["page_id"].cast("long").alias("page_id"), "response.payload_bytes",
                        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
                        "response.record_type",
                        F.col("metadata.fields")["revisits_page_id"].cast("long").alias("refers_to"))
