"""Web archives (WARC 1.1): writing pages as records, and reading archives record by record.

Every record is a gzip member of its own. The reader inflates an archive as a
stream, finds each record's end by its content length, and checks its digests.
Pages with equal payloads are stored once: one record is the response, the others
are revisits that name it.

Archives are plain files. They are written and read through pyarrow's file
systems, so a folder can be local, on HDFS or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import settle
from mensura.session import scratch_folder

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        scheme, _, rest = path.partition(":")
        return fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else path)
    return fs.LocalFileSystem(), path


def digest(data: bytes) -> str:
    """The bare upper-case base32 SHA-1 of `data`."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One page as a gzip member: a response, or a revisit of the response `refers_to`."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else None
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if page_id is None else RECORD_ID.format(page_id),
        "WARC-Target-URI": target,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else RECORD_ID.format(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _inflated(stream: pa.NativeFile, chunk: int = 1 << 18) -> Iterator[tuple[bytes, bool]]:
    """The archive's bytes piece by piece, and whether a gzip member ends there."""
    member, held = zlib.decompressobj(31), b""
    while held or (held := stream.read(chunk)):
        piece = member.decompress(held, chunk)
        held = member.unconsumed_tail or member.unused_data
        yield piece, member.eof
        if member.eof:
            member = zlib.decompressobj(31)
        elif not held and not piece:
            continue
    if member.unused_data or member.unconsumed_tail:
        raise ValueError("the archive ends within a record")


def records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, in order.

    Only the record being read is held. Raises ValueError where the archive is
    damaged: a record that its content length does not fit, or that breaks off.
    """
    held, begun = bytearray(), False
    head: dict[str, str] | None = None
    begin = need = 0
    for piece, ends in _inflated(stream):
        held += piece
        begun = True
        if head is None and (at := held.find(b"\r\n\r\n")) >= 0:
            version, *lines = bytes(held[:at]).decode("utf-8", "replace").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError("no WARC record where one should begin")
            head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            begin, need = at + 4, at + 4 + int(head["content-length"])
        if ends:
            if head is None or len(held) != need + 4 or held[need:] != b"\r\n\r\n":
                raise ValueError("a record's content length does not fit")
            yield head, bytes(held[begin:need])
            held, head, begun = bytearray(), None, False
    if begun:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, most_bytes: int = 1 << 30) -> DataFrame:
    """Write every row of `pages` as a record into archives in `folder`; returns (path, records) of each.

    Of rows with equal payloads of at least `min_revisit_bytes`, that with the
    smallest page_id is the response and the others revisit it. Repeated rows of
    that page_id are responses too, as are all where no page_id is known. A null
    html is an empty payload. A task begins a new archive after `most_bytes`. The
    returned table is settled: it names the archives of finished tasks only, not
    what a lost or repeated attempt has left.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_key"))
    groups = settle(
        keyed.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("_key")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1"),
        "payloads",
    )
    # Fewer than 1,000 payloads can each have over a thousandth of the copies. These are
    # broadcast, and their pages are then spread by page instead of meeting by payload.
    is_large = F.col("_n") * 1000 > (groups.agg(F.sum("_n")).first()[0] or 0)
    large = groups.filter(is_large).select("_key", F.struct("_first").alias("_large"))
    small = groups.filter(~is_large).select("_key", "_first")
    apart = F.when(F.col("_large").isNull(), F.col("_key")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    placed = keyed.join(F.broadcast(large), "_key", "left").withColumn("_key", apart).join(small, "_key", "left")
    first = F.coalesce("_large._first", "_first")
    marked = placed.select(
        "page_id", "url", "html", F.when(~first.eqNullSafe(F.col("page_id")), first).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _place(folder)
        system.create_dir(top, recursive=True)
        out, path, count, size, done = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path, count, size = f"{top}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(path, compression=None)
                size += out.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())) or 0
                count += 1
                if out.tell() >= most_bytes:
                    out.close()
                    out = None
                    done.append((path, count))
        if out is not None:
            out.close()
            done.append((path, count))
        if done:
            paths, counts = zip(*done)
            names = [f"{folder}/{p.rpartition('/')[2]}" for p in paths]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts, pa.int64())], ["path", "records"])

    return settle(marked.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column path, each archive read from begin to end by one task.

    Returns path, record_type, record_id, url, payload (null for revisits),
    payload_bytes, payload_digest, refers_to and error. A record whose digests do
    not fit has an error; an archive that breaks off ends with a row that has only
    path and error.
    """
    names = ["path", "record_type", "record_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to", "error"]
    kinds = [pa.string()] * 4 + [pa.binary(), pa.int64()] + [pa.string()] * 3

    def parse(path: str, head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = [int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        kind, stated = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
        error = None
        if head.get("warc-block-digest", "sha1:" + digest(block)) != "sha1:" + digest(block):
            error = "block digest"
        elif kind == "response" and stated and stated != digest(payload):
            error = "payload digest"
        size = len(payload) if kind == "response" else lengths[0] if lengths else None
        return (path, kind, head.get("warc-record-id"), head.get("warc-target-uri"), payload if kind == "response" else None,
                size, stated or None, head.get("warc-refers-to"), error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = _place(path)
                try:
                    with system.open_input_stream(place, compression=None) as stream:
                        for head, block in records(stream):
                            rows.append(parse(path, head, block))
                            size += len(block)
                            if size > 16_000_000 or len(rows) >= 5_000:
                                yield batch_of()
                                rows.clear()
                                size = 0
                except (ValueError, KeyError, zlib.error) as problem:
                    rows.append((path, *[None] * 7, f"{type(problem).__name__}: {problem}"))
        if rows:
            yield batch_of()

    schema = ("path string, record_type string, record_id string, url string, payload binary, payload_bytes bigint, "
              "payload_digest string, refers_to string, error string")
    count = max(1, archives.count())  # one row an archive, so that each is a task
    return archives.select("path").repartition(count, "path").mapInArrow(run, schema)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write `pages` to archives in a new folder under the checkpoint folder, and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (a
    page_id), archive and error of every record.
    """
    folder = scratch_folder(pages.sparkSession, "warc")
    kind = pages.schema["page_id"].dataType

    def number(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).cast(kind)

    found = read_archives(write_archives(pages, folder, min_revisit_bytes))
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), F.col("path").alias("archive"), "error",
    )
