"""Write crawled pages as WARC archives compressed with a shared Zstandard dictionary.

Each archive begins with a skippable frame that holds a dictionary built from its own first
records; every record is a frame of its own, so one can be read without the others. Pages
whose payload another page already archives become revisit records without a payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.shared import write_file
from cohort_spark.session import scratch_path
from cohort_spark.sources.tables import read_table

#: Number of the skippable frame that holds the dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of records from which an archive's dictionary is built.
DICTIONARY_SAMPLE = 2 << 20
ARCHIVE_BYTES = 64 << 20
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "none>").rpartition(":")[2][:-1]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without ``payload`` it is a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [("WARC-Type", "response" if payload is not None else "revisit"), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if payload is None:
        fields += [("WARC-Refers-To", _name(refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A whole .warc.zst file."""
    sample, held = [], 0
    for r in records:
        if held >= DICTIONARY_SAMPLE:
            break
        sample.append(r[:DICTIONARY_SAMPLE - held])
        held += len(r)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too few records to find what they share
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw = dictionary.as_bytes()
    pack = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(raw)), raw, *map(pack.compress, records)])


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a .warc.zst file."""
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(bytes(content[8:8 + size]))
    unpack = zstandard.ZstdDecompressor(dict_data=dictionary)
    lines = io.BufferedReader(unpack.stream_reader(io.BytesIO(content[8 + size:]), read_across_frames=True), 1 << 20)
    while lines.readline():
        fields = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    part, number, records, held = TaskContext.get().partitionId(), 0, [], 0

    def close():
        name = f"pages-{part:06d}-{number:05d}.warc.zst"
        write_file(folder, name, archive(records))
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(records)])], names=["archive", "records"])

    for batch in batches:
        for row in zip(*(c for c in batch.columns)):
            page_id, url, html, size, digest, first = (x.as_py() for x in row)
            again = first is not None and first != page_id
            records.append(record(page_id, url, None if again else (html or "").encode(), size, digest, first, date))
            held += len(records[-1])
            if held >= ARCHIVE_BYTES:
                yield close()
                number, records, held = number + 1, [], 0
    if records:
        yield close()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive (page_id, url, html) rows below ``folder``; returns (archive, records).

    Of pages with equal payloads of at least 1,000 bytes, that with the largest id keeps the
    payload and the others refer to it. Null html is an empty payload, a null url becomes
    about:blank, rows that repeat the largest id all keep their payload. Without pages, no
    file is written."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.octet_length(html).cast("long").alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    copies = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left").select(
        "page_id", "url", F.when(F.col("first").isNull() | (F.col("first") == F.col("page_id")), F.col("html")).alias("html"), "size", "digest", "first")
    return rows.mapInArrow(lambda b: _write(b, folder, date), "archive string, records long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in read_archive(content.as_buffer()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                kind = fields["WARC-Type"]
                if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                rows.append((_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, kind, _page_id(fields.get("WARC-Refers-To"))))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives below ``folder``; payloads are checked against
    their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return files.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    folder = scratch_path(spark, "warc")
    written = write_archives(read_table(spark, data_dir, "pages"), folder).agg(F.sum("records")).collect()[0][0]
    if not written:
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, folder).drop("url")
