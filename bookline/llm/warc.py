"""Writing pages as WARC archives and reading archives in parallel pieces.

Every record is a gzip member of its own. A reading task gets a byte range, looks for the gzip magic
bytes, accepts a place only if what it decodes to starts like a WARC record, and then reads members in
sequence. A record belongs to the range in which its member starts, so each record is read exactly once
wherever the ranges are cut, and one large archive feeds many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.files import committed_file, list_files, open_store
from bookline.llm.tables import read_table
from bookline.session import materialize, work_dir

SUFFIX = ".warc.gz"
# Payloads from this size on are stored once; later equal ones become revisit records.
MIN_SHARED_BYTES = 100
RANGE_BYTES = 8 << 20
_CHUNK = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, " \
          "payload_bytes long, payload binary"


def _record(page: dict) -> bytes:
    """One record; page numbers and the full payload's size are kept as extension fields."""
    revisit = page["record_type"] == "revisit"
    payload = b"" if revisit else page["payload"]
    fields = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Payload-Length": page["payload_bytes"], "Content-Type": "text/html", "Content-Length": len(payload)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value.lstrip("-").isdigit() else None

    body = body[:int(fields["Content-Length"])]
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
            "payload_bytes": int(fields.get("Payload-Length", len(body))), "payload": body}


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide for each page whether it is stored or refers to an equal one.

    A NULL html is an empty payload. Of equal payloads the one with the smallest page_id is stored;
    rows that repeat that page_id are stored too. Digests are combined before they are shuffled, and
    only pages of shared payloads find a partner in the join.
    """
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumns({"payload_bytes": F.length("payload").cast("long"),
                                   "payload_digest": F.sha2("payload", 256)})
    shared = (records.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = records.join(shared, "payload_digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_page"),
                         F.col("page_id").isNull() & F.col("first_page").isNotNull())
    return joined.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                               "refers_to": F.when(revisit, F.col("first_page"))}).drop("first_page")


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as one archive per task; returns name and records of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}", 0
        with committed_file(folder, name) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    packer = zlib.compressobj(5, wbits=31)
                    out.write(packer.compress(_record(page)) + packer.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})

    return materialize(plan_records(pages).mapInArrow(write, "name string, n_records long"), "warc-files")


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded members that start in bytes start to end of an archive."""
    buffer, at = b"", start  # the buffer holds the file's bytes from ``at`` on
    synced = start == 0
    while at < end:
        if len(buffer) < 64:
            more = file.read_at(_CHUNK, at + len(buffer))
            buffer += more
            if not buffer or not more and len(buffer) < len(_MAGIC):
                return
        if not synced:
            place = buffer.find(_MAGIC)
            if place < 0:
                at, buffer = at + len(buffer) - 2, buffer[-2:]
                buffer += file.read_at(_CHUNK, at + len(buffer))
                if len(buffer) <= 2:
                    return
                continue
            at, buffer = at + place, buffer[place:]
            if at >= end:
                return
        unpacker, parts, size, ahead = zlib.decompressobj(wbits=31), [], 0, buffer
        valid, read = True, len(buffer)
        try:
            while not unpacker.eof:
                parts.append(unpacker.decompress(ahead))
                size += len(parts[-1])
                if not synced and size >= 5 and not b"".join(parts).startswith(b"WARC/"):
                    valid = False
                    break
                if not unpacker.eof:
                    ahead = file.read_at(_CHUNK, at + read)
                    if not ahead:
                        raise EOFError("archive ends inside a record")
                    read += len(ahead)
        except zlib.error:
            if synced:
                raise
            valid = False
        except EOFError:
            if synced:
                raise
            valid = False
        record = b"".join(parts) if valid else b""
        if not record.startswith(b"WARC/"):
            at, buffer = at + 1, buffer[1:]
            synced = False
            continue
        yield record
        synced = True
        buffer = unpacker.unused_data
        at += read - len(buffer)


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in ``folder``, read in ranges of ``range_bytes``.

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (empty for
    revisits). A folder without archives gives no rows.
    """
    ranges = [(name, at, min(at + range_bytes, size)) for name, size in list_files(folder, SUFFIX)
              for at in range(0, size, range_bytes)]
    if not ranges:
        return spark.createDataFrame([], _SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for piece in batch.to_pylist():
                rows, size = [], 0
                with store.open_input_file(f"{path}/{piece['name']}") as file:
                    for record in _members(file, piece["start"], piece["end"]):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = spark.createDataFrame(ranges, "name string, start long, end long")
    return tasks.repartition(min(len(ranges), 10_000)).mapInArrow(read, _SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold."""
    folder = work_dir(spark, "warc", fresh=True)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).withColumns({
        "payload_digest": F.when(F.col("record_type") == "revisit", F.col("payload_digest"))
        .otherwise(F.sha2("payload", 256)),
        "payload_bytes": F.when(F.col("record_type") == "revisit", F.col("payload_bytes"))
        .otherwise(F.length("payload").cast("long"))}).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
