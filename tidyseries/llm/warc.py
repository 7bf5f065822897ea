"""Writes web pages as dictionary-compressed WARC archives, and reads them back.

An archive starts with a skippable frame that holds a Zstandard dictionary
built from its own records; every record follows as a frame of its own, so a
reader can start at any of them.  Of pages with equal payloads one is a full
response; the others are short revisit records that refer to it.

Tasks write straight to a folder in storage that all executors share, through
Arrow's file systems.  An archive gets its name only once it is complete, and
the returned list names those that count, so tasks can be lost and repeated.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: An archive's dictionary is fitted to records from all over it, up to this size together.
TRAINING_BYTES = 1 << 22
#: Records gathered for one archive, before compression.
ARCHIVE_BYTES = 1 << 25

ARCHIVES = "path string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def qualified(spark, path: str) -> str:
    """The full URI of a path, as Spark's file system and Arrow's both take it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def payload_digest(html: str) -> Column:
    return F.sha1(F.coalesce(html, F.lit("")).cast("binary"))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of all payloads of pages that a page with a larger id has too; no id is below all others."""
    known = pages.select("page_id", payload_digest("html").alias("digest"),
                         F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")).where(F.col("size") >= least_bytes)
    full = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return (known.join(full, "digest").where("refers_to > page_id or (page_id is null and refers_to is not null)")
            .select("page_id", "digest", "refers_to").distinct())


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%:/?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]):
    """A dictionary from records all over the archive; None where they are too few to build one."""
    import zstandard

    every = max(1, -(-sum(map(len, records)) // TRAINING_BYTES))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::every], k=512, d=8)
    except zstandard.ZstdError:
        return None


def archive_bytes(records: list[bytes], level: int = 3):
    """The parts of an archive: the dictionary's frame, if there is one, then a frame for each record."""
    import zstandard

    fitted = _dictionary(records)
    if fitted:
        data = fitted.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
        fitted.precompute_compress(level=level)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=fitted, write_checksum=True)
    yield from map(compressor.compress, records)


def _writer(folder: str, date: str):
    def write(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        held, size, number = [], 0, 0
        task = TaskContext.get()

        def flush():
            # Another attempt of this task may hold other pages, so each has names of its own.
            name = f"{root}/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number:05d}.warc.zst"
            part, written = f"{name}.{uuid.uuid4().hex}.part", 0
            with store.open_output_stream(part, compression=None) as out:
                for data in archive_bytes(held):
                    written += out.write(data)
            store.move(part, name)
            return pa.RecordBatch.from_pylist([{"path": name, "records": len(held), "bytes": written}],
                                              pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                record = _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                held.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()
    return write


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Plans the archives of ``pages (page_id, url, html, ...)``; they are written as the returned list is computed.

    Run it once and store the list ``(path, records, bytes)``: it names the
    archives that count.  Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest page_id is the response.  Null html
    is an empty payload; a page without an id gets a random record name, and refers
    to any page with an id and the same payload; rows that repeat a page_id are all written.
    """
    spark = pages.sparkSession
    folder = qualified(spark, folder)
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    pages = pages.select("page_id", "url", "html")
    # A page_id can be null or come with several payloads, each a revisit or not.
    other = revisits(pages, least_bytes).select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
    return (pages.join(other, F.col("page_id").eqNullSafe(F.col("_id")) & (payload_digest("html") == F.col("_digest")), "left")
            .select("page_id", "url", "html", "refers_to").mapInArrow(_writer(folder, date), ARCHIVES))


def parsed_record(data: bytes) -> dict:
    """The fields of one record; a response's payload must have the digest that its header names."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    lengths = [line for line in http.decode().split("\r\n") if line.startswith("Content-Length: ")]
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(lengths[0].split(": ")[1]), "payload": None if revisit else payload}


def archived_records(stream):
    """The bytes of each record of an open archive, one at a time."""
    import zstandard

    held = stream.read(8)
    magic, size = struct.unpack("<II", held) if len(held) == 8 else (0, 0)
    fitted = None
    if magic == DICTIONARY_MAGIC:
        fitted, held = zstandard.ZstdCompressionDict(stream.read(size)), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=fitted)
    while held or (held := stream.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not held and not (held := stream.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _reader(folder: str):
    def read(batches):
        from pyarrow import fs

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for data in archived_records(stream):
                        rows.append(parsed_record(data))
                        size += len(data)
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of a stored list of archives in ``folder``; revisits have no payload, but its size and digest."""
    files = max(1, archives.count())
    return (archives.select("path").repartition(files)
            .mapInArrow(_reader(qualified(archives.sparkSession, folder)), RECORDS))
