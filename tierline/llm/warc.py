"""WARC archives of web pages, with one gzip member and one index line for each record.

Crawlers often write an archive as a single gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, in small pieces,
rewrites every record as a gzip member of its own and notes where it begins in
a sidecar index, so that any record can be fetched by itself.

Archives are files below a folder that all machines share. Every attempt of a
task writes files of its own name, and only names that a finished task reports
are read: a lost executor leaves at worst an unused file.

Defined results: a null page counts as empty. A page without an id is archived
under a random record id and read back without one. A URL is archived without
white space and control characters, a missing one as about:blank. A row that is
stored twice gives two records.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import stored

END = b"\r\n\r\n"
PIECE = 1 << 20
#: An archive is closed once it holds this many bytes of records before compression.
ARCHIVE_BYTES = 256 << 20
#: Records read back are passed on once they hold this many bytes.
READ_BYTES = 8 << 20
CAPTURED = "2026-01-01T00:00:00Z"

_length = re.compile(rb"^Content-Length: *(\d+)", re.I | re.M)


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder given as a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{f'page:{page_id}' if page_id is not None else f'uuid:{uuid.uuid4()}'}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or 'about:blank')}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + END + block + END


def parsed(member: bytes) -> tuple[int | None, str, bytes | None, int, str, str, int | None]:
    """Page id, URL, payload (none in a revisit record), its length and digest (hex) by the headers, record type and the page referred to."""
    head, _, block = member.partition(END)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    page = lambda name: int(m[1]) if (m := re.fullmatch(rb"<urn:page:(-?\d+)>", fields.get(name, b""))) else None
    digest = base64.b32decode(fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")).hex()
    http, _, payload = block.removesuffix(END).partition(END)
    kind = fields[b"WARC-Type"].decode()
    return (
        page(b"WARC-Record-ID"), fields[b"WARC-Target-URI"].decode(), None if kind == "revisit" else payload,
        int(_length.search(http)[1]), digest, kind, page(b"WARC-Refers-To"),
    )


def records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of one gzip stream (or of several members in a row), inflated piece by piece."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), None
    while data := stream.read(PIECE):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while True:
            if need is None:
                if (head := held.find(END, at)) < 0:
                    break
                need = head + 4 - at + int(_length.search(held, at, head + 2)[1]) + 4
            if len(held) - at < need:
                break
            yield bytes(held[at:at + need])
            at, need = at + need, None
        del held[:at]


def normalise(source: BinaryIO, target: BinaryIO, level: int = 6) -> Iterator[tuple[int, int]]:
    """Rewrites every record as its own gzip member; gives each member's offset and length."""
    offset = 0
    for item in records(source):
        squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
        member = squeeze.compress(item) + squeeze.flush()
        target.write(member)
        yield offset, len(member)
        offset += len(member)


def write_streams(pages: DataFrame, folder: str, least_shared: int) -> DataFrame:
    """Archives (`path`) of all pages, each a single gzip stream.

    Of pages with equal content of at least `least_shared` bytes only the one
    with the largest id is stored in full; the others refer to it. `pages` has
    the columns `page_id`, `url` and `html`.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (
        pages.where(F.octet_length("html") >= least_shared).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    )
    pages = pages.join(stored(shared, folder, "shared"), "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = opened(folder)
        store.create_dir(f"{at}/streams")
        out, size = None, 0
        for rows in batches:
            for row in rows.itertuples(index=False):
                if out is None:
                    path, squeeze, size = f"{at}/streams/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(1, zlib.DEFLATED, 31), 0
                    out = store.open_output_stream(path, compression=None)
                whole = lambda v: None if pd.isna(v) else int(v)
                item = record(whole(row.page_id), row.url, row.html.encode("utf-8", "replace"), row.digest, whole(row.refers_to))
                out.write(squeeze.compress(item))
                size += len(item)
                if size >= ARCHIVE_BYTES:
                    out.write(squeeze.flush())
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pd.DataFrame({"path": [path]})

    # Ids as text: a column of whole numbers with gaps would reach Python as floats and lose digits.
    text_ids = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    return stored(text_ids.mapInPandas(write, "path string"), folder, "stream-list")


def by_archive(archives: DataFrame) -> DataFrame:
    """One partition for each archive, as far as chance deals them so."""
    return archives.repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Archives (`path`) with a gzip member for each record; `path` + '.idx' lists offset and length of every member."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = opened(folder)
        store.create_dir(f"{at}/records")
        for rows in batches:
            for source in rows.path:
                path = f"{at}/records/{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(source, compression=None) as old, store.open_output_stream(path, compression=None) as new, store.open_output_stream(f"{path}.idx") as index:
                    for offset, length in normalise(old, new):
                        index.write(b"%d %d\n" % (offset, length))
                yield pd.DataFrame({"path": [path]})

    return stored(by_archive(archives).mapInPandas(run, "path string"), folder, "record-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row for each record of normalised archives, fetched through their indexes.

    `payload` is the page as stored, null where the record refers to another
    page; `payload_bytes` and `payload_digest` are what the headers say of it.
    """
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    table = lambda found: pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = opened(folder)
        for rows in batches:
            for path in rows.path:
                with store.open_input_stream(f"{path}.idx") as index, store.open_input_file(path) as archive:
                    found, size = [], 0
                    for line in index.read().splitlines():
                        offset, length = map(int, line.split())
                        archive.seek(offset)
                        item = zlib.decompress(archive.read(length), 31)
                        found.append(parsed(item))
                        size += len(item)
                        if size >= READ_BYTES:
                            yield table(found)
                            found, size = [], 0
                yield table(found)

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return by_archive(archives).mapInPandas(run, schema)
