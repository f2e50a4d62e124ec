"""Web archives: writing pages as WARC files and reading them back as a chunk table.

Payloads travel as rows of (record, chunk number, bytes) in both directions, so no task
holds a whole oversized record: the writer appends one chunk after another to the
record's gzip member, and the reader emits chunks as it inflates them, each with the
SHA-1 digest and the length of the payload so far.

Cases: a null payload is an empty one; a null url writes no target header; repeated rows
are written as records of their own; an empty table gives an empty chunk table; other
columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir, scratch_path

CHUNK_BYTES = 1 << 20
CHUNKS = ("page_id long, record_type string, refers_to long, url string, chunk_no long, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages as records: of equal payloads only the one with the largest page_id is stored.

    Adds ``payload`` (null for a revisit), ``bytes``, ``sha1`` (hexadecimal) and
    ``refers_to``, the page that holds a revisit's payload.  Payloads below ``min_bytes``
    are always stored.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    stored = (records.where(F.col("bytes") >= min_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("stored")))
    # Rebalanced, so that the join deals both sides anew and can split a very common payload.
    joined = records.join(stored.hint("rebalance"), "sha1", "left")
    refers_to = F.when(F.col("page_id") < F.col("stored"), F.col("stored"))
    return joined.select("page_id", "url", "bytes", "sha1", refers_to.alias("refers_to"),
                         F.when(refers_to.isNull(), F.col("payload")).alias("payload"))


def _header(row: dict) -> bytes:
    """The WARC header, and the HTTP header that begins the record's block."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['bytes']}\r\n\r\n")
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
             f"WARC-Payload-Digest: sha1:{base32_digest(bytes.fromhex(row['sha1']))}",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", " ", row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        # A name of its own for each attempt: only files that a finished task reports are read.
        path, records, member = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        files.create_dir(root, recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    if row["chunk_no"] == 0:
                        member, records = zlib.compressobj(2, zlib.DEFLATED, 31), records + 1
                        out.write(member.compress(_header(row)))
                    out.write(member.compress(row["data"] or b""))
                    if row["last"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "records": [records]})

    return run


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write records (see ``with_revisits``) as WARC files under ``folder``, one per task.

    ``folder`` is a path or URI that all executors share.  Returns ``file`` and its number
    of ``records``.  A lost task is run again and writes a new file; what it left is ignored.
    """
    ensure_checkpoint_dir(records.sparkSession)
    last = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes) - 1, F.lit(0))
    part = F.substring("payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
    chunks = (records.withColumn("last_no", F.coalesce(last, F.lit(0)).cast("long"))
              .withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), "last_no")))
              .select("page_id", "url", "bytes", "sha1", "refers_to", "chunk_no",
                      (F.col("chunk_no") == F.col("last_no")).alias("last"), part.alias("data")))
    return chunks.mapInArrow(_write(folder), "file string, records long").where("records > 0").checkpoint()


def _headers(stream: gzip.GzipFile) -> dict[str, str]:
    """The header lines up to the next empty line, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _records(stream: gzip.GzipFile, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        warc = _headers(stream)
        stream.readline()
        http = _headers(stream)
        kind, size = warc["warc-type"], int(http["content-length"])
        about = (_page(warc["warc-record-id"]), kind, _page(warc.get("warc-refers-to")), warc.get("warc-target-uri"))
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield (*about, 0, None, size, stated, True)
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while number == 0 or done < size:
            data = stream.read(min(chunk_bytes, size - done))
            digest.update(data)
            done += len(data)
            if size and not data or done == size and base32_digest(digest.digest()) != stated:
                raise ValueError(f"record of page {about[0]} is damaged")
            yield (*about, number, data if with_data else None, done, base32_digest(digest.digest()), done == size)
            number += 1


def _read(folder: str, chunk_bytes: int, with_data: bool):
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(),
             pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as f:
                rows, held = [], 0
                for row in _records(f, chunk_bytes, with_data):
                    rows.append(row)
                    held += len(row[5] or b"") + 200
                    if held > 4 * CHUNK_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return run


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES,
                  with_data: bool = True) -> DataFrame:
    """The chunk table of WARC files: a row per payload chunk, in order within a record.

    ``archives`` has a column ``file`` of names under ``folder``.  ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) cover the payload up to and including the chunk, so
    the row marked ``last`` has those of the whole.  A revisit has one row without data and
    the figures of the payload it refers to.  ``with_data=False`` checks payloads but
    leaves their bytes out.  A payload that does not match its stated digest is an error.
    """
    # With a fixed number of parts the few names are not put together into one task.
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = archives.select("file").repartition(parts, "file")
    return files.mapInArrow(_read(folder, chunk_bytes, with_data), CHUNKS)


def archive_round_trip(pages: DataFrame, folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write pages as archives and read them back; one row per record, without the bytes.

    Without ``folder`` a new one under the session's shared folder is used.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    written = write_archives(with_revisits(pages, min_bytes), folder)
    return read_archives(written, folder, with_data=False).where("last").drop("data", "chunk_no", "last")
