"""Web archives: writing pages as WARC records and making them readable at random.

Crawlers that compress a whole archive as one gzip stream leave it readable only from
the start.  The normaliser inflates such a stream once, writes every record as a gzip
member of its own and lists the members' places in an index file beside the archive.
Records whose payload an earlier record already holds become revisits on the way.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import groups, look_up, stored
from vigil.session import scratch_path
from vigil.sources.tables import read_table

DATE = "2024-01-01T00:00:00Z"  # of records whose table has no time
WHOLE_LEVEL, MEMBER_LEVEL = 1, 4
CHUNK = 1 << 20


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; paths without a scheme are local."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int, url: str, payload: bytes, sha1: str) -> bytes:
    """A response record; ``key`` names it."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return header("response", key, url, sha1, len(body) + len(payload)) + body + payload + b"\r\n\r\n"


def header(kind: str, key: int, url: str, sha1: str, length: int, more: str = "") -> bytes:
    url = "".join(url.splitlines())
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{key}>\r\nWARC-Date: {DATE}\r\n"
            f"WARC-Target-URI: {url}\r\nWARC-Payload-Digest: sha1:{sha1}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {length}\r\n\r\n").encode()


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def records(stream) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of every record of an inflated archive, one at a time."""
    while head := read_head(stream):
        block = stream.read(int(fields(head)["Content-Length"]))
        stream.read(4)
        yield head, block


def read_head(stream) -> bytes:
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line)
    return b"".join(lines)


def revisit(head: bytes, block: bytes, refers_to: int) -> bytes:
    """The same record without its payload, which ``refers_to`` holds."""
    f, body = fields(head), block[:block.index(b"\r\n\r\n") + 4]
    more = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    return header("revisit", int(f["WARC-Record-ID"][10:-1]), f.get("WARC-Target-URI", ""), f["WARC-Payload-Digest"][5:],
                  len(body), more) + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``page_id``, ``url``, ``html`` as one gzip stream and
    return ``archive``, ``position``, ``page_id``, ``bytes`` and ``digest`` of the records.

    Every attempt of a task writes a file of its own, so a repeated one harms nothing."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = place(folder)
        system.create_dir(root, recursive=True)
        name, position, pack = f"{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(WHOLE_LEVEL, wbits=31)
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for key, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode("utf-8", "replace")
                    sha1 = digest(payload)
                    out.write(pack.compress(record(key, url or "", payload, sha1)))
                    rows.append((name, position, key, len(payload), sha1))
                    position += 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["archive", "position", "page_id", "bytes", "digest"])
            out.write(pack.flush())
    return pages.select("page_id", "url", "html").mapInArrow(
        write, "archive string, position long, page_id long, bytes long, digest string")


def normalise(listed: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives with one gzip member per record, an index file beside each.

    ``listed`` has ``archive``, ``position`` and ``refers_to`` (a page, or null for records
    that keep their payload).  Returns ``archive``, ``start``, ``stop`` of each member."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, old), (to, new) = place(source), place(target)
        to.create_dir(new, recursive=True)
        for (archive,), rows in groups(batches, ["archive"]):
            refers, name = rows["refers_to"].to_pylist(), f"{uuid.uuid4().hex}.warc.gz"
            start, places = 0, []
            with (system.open_input_stream(f"{old}/{archive}", compression="gzip") as whole,
                  to.open_output_stream(f"{new}/{name}", compression=None) as out,
                  to.open_output_stream(f"{new}/{name}.idx", compression=None) as index):
                for (head, block), first in zip(records(io.BufferedReader(whole, CHUNK)), refers):
                    data = head + b"\r\n" + block + b"\r\n\r\n" if first is None else revisit(head, block, first)
                    pack = zlib.compressobj(MEMBER_LEVEL, wbits=31)
                    size = out.write(member := pack.compress(data) + pack.flush()) or len(member)
                    index.write(f"{fields(head)['WARC-Record-ID']} {start} {size}\n".encode())
                    places.append((name, start, start + size))
                    start += size
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], ["archive", "start", "stop"])
    # The rows are small but the work isn't, so the number of tasks follows the archives.
    archives = max(1, listed.select("archive").distinct().count())
    return (listed.select("archive", "position", "refers_to").repartition(archives, "archive")
            .sortWithinPartitions("archive", "position")
            .mapInArrow(rewrite, "archive string, start long, stop long"))


def read_members(index: DataFrame, folder: str) -> DataFrame:
    """Read the records at the places that ``index`` lists, in any order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = place(folder)
        for (archive,), rows in groups(batches, ["archive"]):
            out = []
            with system.open_input_file(f"{root}/{archive}") as file:
                for start, stop in zip(rows["start"].to_pylist(), rows["stop"].to_pylist()):
                    file.seek(start)
                    head, block = next(records(io.BytesIO(zlib.decompress(file.read(stop - start), wbits=31))))
                    f = fields(head)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, sha1, refers = f["WARC-Type"], f["WARC-Payload-Digest"][5:], f.get("WARC-Refers-To")
                    if kind == "response" and digest(payload) != sha1:
                        raise ValueError(f"{archive}: the record at {start} doesn't match its digest")
                    out.append((int(f["WARC-Record-ID"][10:-1]), int(fields(http + b"\r\n")["Content-Length"]), sha1, kind,
                                int(refers[10:-1]) if refers else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> tuple[DataFrame, str]:
    """Write ``pages`` as normalised archives; returns the members' places and the folder.

    Of records with equal payloads of at least ``least_bytes`` the one with the smallest
    ``page_id`` keeps its payload, the others revisit it.  A null html is an empty
    payload, a null url an empty one; rows with a null id are left out.  Where a page
    repeats, the record written first keeps the payload."""
    root = scratch_path(pages.sparkSession, "archives")
    written = stored(write_archives(pages.where("page_id is not null"), f"{root}/whole"), "records")
    firsts = (written.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.min(F.struct("page_id", "archive", "position")).alias("first")))
    own = F.struct("page_id", "archive", "position")
    listed = look_up(written, "digest", firsts).withColumn(
        "refers_to", F.when(own != F.col("first"), F.col("first.page_id")))
    return stored(normalise(listed, f"{root}/whole", f"{root}/members"), "members"), f"{root}/members"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and read every record back from its place."""
    return read_members(*archive_pages(read_table(spark, data_dir, "pages")))
