"""Web archives in the WARC format, with a two-level index of captures.

Pages become WARC records, written as plain ``.txt`` parts whose content is a valid WARC file: each record
ends with two line breaks, which Spark's text writer puts between rows. Pages with equal payloads are
stored once; the others are ``revisit`` records that refer to the stored one.

The index sorts captures by a key with the host reversed, so that a site's pages are neighbours. Sorted
lines are packed into compressed blocks; a sparse directory of each block's first and last key leads to the
one block that can hold a key, a binary search in it to the line, and the line to the record's bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.common import slices
from rosterline.work import WorkFolder

END = "\r\n\r\n"
FILE_BYTES = 32 << 20
BLOCK_LINES = 3000
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000
CAPTURE = (
    "key string, url string, page_id long, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, file string, offset long, length long"
)


def _digest(payload: Column) -> Column:
    return F.sha1(F.encode(payload, "UTF-8"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``); ``date`` is the capture time.

    Null payloads are empty; a null URL is left out of the record. Of equal payloads of 1000 bytes or
    more, the record with the largest ``page_id`` keeps the payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), _digest(payload).alias("digest"))
    size = F.octet_length("payload")
    work = WorkFolder(pages.sparkSession)
    shared = rows.where(size >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
    # Written first, so that Spark knows the size of this table and moves it rather than the payloads.
    shared = work.stage(shared.where("n > 1").drop("n"), "shared-payloads")
    mean = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)) + 600)).first()[0] or 1

    linked = rows.join(shared, "digest", "left")
    revisit = F.col("keeper").isNotNull() & (F.col("keeper") != F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    line = lambda title, value: F.concat(F.lit(f"\r\n{title}: "), value)
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", name(F.col("keeper"))),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END),
    )
    records = linked.select(F.concat(head, block).alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", max(1, int(file_bytes / mean))).text(path)


def host_key(url: str | None) -> str:
    """``https://www.b.example/x?y`` becomes ``example,b)/x?y``; null becomes ``-``."""
    if url is None:
        return "-"
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def parse_record(data: memoryview | bytes, offset: int) -> dict:
    """Headers and place of the record at ``offset``."""
    data = bytes(data) if isinstance(data, memoryview) else data
    head = data.index(b"\r\n\r\n", offset)
    lines = data[offset:head].decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    body = head + 4
    end = body + int(fields["Content-Length"])
    http = data.index(b"\r\n\r\n", body) + 4
    declared = int(data[body:http].split(b"Content-Length: ")[1].split(b"\r\n")[0])
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    return {
        "url": fields.get("WARC-Target-URI"), "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": declared, "offset": offset, "length": end + 4 - offset, "http": http, "end": end,
    }


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def index_archives(spark: SparkSession, archives: str, path: str) -> None:
    """Read the archives once and write their index: sorted blocks of captures with first and last key."""
    names = [field.split()[0] for field in CAPTURE.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            file, data, offset, rows = batch.column(0)[0].as_py(), batch.column(1)[0].as_py(), 0, []
            while offset < len(data):
                row = parse_record(data, offset)
                offset += row["length"]
                rows.append({"key": host_key(row["url"]), "file": file} | row)
            kind = pa.schema([(n, pa.string() if n in ("key", "url", "record_type", "payload_digest", "file") else pa.int64()) for n in names])
            yield pa.RecordBatch.from_pylist([{n: row[n] for n in names} for row in rows], schema=kind)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in slices(batches, BLOCK_LINES):
            held.append(batch)
            count += batch.num_rows
            if count >= BLOCK_LINES:
                yield block(held)
                held, count = [], 0
        if count:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        keys = table.column("key")
        return pa.RecordBatch.from_pydict({
            "first_key": [keys[0].as_py()], "last_key": [keys[-1].as_py()], "lines": [table.num_rows],
            "block": [zlib.compress(sink.getvalue(), 4)],
        })

    captures = _files(spark, archives).mapInArrow(scan, CAPTURE)
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(pack, "first_key string, last_key string, lines long, block binary").write.parquet(path)


def open_block(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(zlib.decompress(data)).read_all()


def find_captures(spark: SparkSession, index: str, url: str) -> list[dict]:
    """All captures of one URL: the directory names the blocks, a binary search the lines."""
    key = host_key(url)
    blocks = spark.read.parquet(index).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    found = []
    for row in blocks.select("block").toLocalIterator():
        table = open_block(bytes(row.block))
        keys = table.column("key").to_pylist()
        at = bisect_left(keys, key)
        while at < len(keys) and keys[at] == key:
            found += table.slice(at, 1).to_pylist()
            at += 1
    return found


def read_capture(spark: SparkSession, capture: dict) -> bytes:
    """The bytes of one record, read from its place in its file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["offset"])
        return bytes(stream.readNBytes(capture["length"]))
    finally:
        stream.close()


def read_captures(spark: SparkSession, archives: str, index: str) -> DataFrame:
    """Every capture of the index, checked against the record at its place.

    A response whose payload doesn't have the stated size and digest raises an error.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield from open_block(batch.column(0)[0].as_py()).to_batches()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            file, data, offset, rows = batch.column(0)[0].as_py(), batch.column(1)[0].as_py(), 0, []
            while offset < len(data):
                row = parse_record(data, offset)
                if row["record_type"] == "response":
                    payload = data[row["http"] : row["end"]]
                    if (hashlib.sha1(payload).hexdigest(), len(payload)) != (row["payload_digest"], row["payload_bytes"]):
                        raise ValueError(f"damaged record at {offset} of {file}")
                rows.append({"file": file, "offset": offset, "length": row["length"]})
                offset += row["length"]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    captures = spark.read.parquet(index).select("block").mapInArrow(lines, CAPTURE)
    # Payloads are checked where they are read; only the places of sound records move.
    sound = _files(spark, archives).mapInArrow(check, "file string, offset long, length long")
    return captures.join(sound, ["file", "offset", "length"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages, index the archives, and return what the index leads to, one row per page."""
    spark = pages.sparkSession
    work = WorkFolder(spark)
    archives, index = work.new_path("archives"), work.new_path("index")
    write_archives(pages, archives)
    index_archives(spark, archives, index)
    return read_captures(spark, archives, index)
