"""Web archives (WARC 1.1) compressed with Zstandard: one frame a record, a dictionary in front.

An archive starts with a skippable frame that holds the dictionary for all its
other frames.  Spark writes and reads the files, so they can lie on any file
system it knows, and a lost task leaves no half-written archive behind.  The
text writer puts a separator after every value: here an empty skippable frame,
which readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.columns import in_batches
from ledgerlake.operators.materialize import store_columns
from ledgerlake.session import shared_dir

FRAME, DICTIONARY, SKIPPABLE = 0xFD2FB528, 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
SEPARATOR = "P*M\x18\0\0\0\0"  # an empty skippable frame
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
LEAST_REVISITED = 1000
RECORDS_PER_ARCHIVE = 4096
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10  # what a dictionary is trained on, and its size
CHUNK = 1 << 16
BROADCAST_ROWS = 200_000
SALTS = 32
RECORD_SCHEMA = """archive string, record_id string, record_type string, url string, payload binary, payload_bytes long,
    payload_digest string, refers_to string, error string"""


def header_text(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1F\x7F]", lambda c: f"%{ord(c[0]):02X}", value)


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: the HTTP answer, or only its headers if ``refers_to`` names a record with the same payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers_to else answer + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = header_text(url)
    if refers_to:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    return "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), "", ""]).encode() + block + b"\r\n\r\n"


def dictionary_of(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Trained on the first records of an archive; None if they are too few or too small."""
    sizes = itertools.accumulate(map(len, records))
    sample = [r[:CHUNK] for r, size in zip(records, sizes) if size <= SAMPLE_BYTES]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, sample)) // 8), sample)
    except zstandard.ZstdError:
        return None


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive after another: first the dictionary's, then one for each of at most ``RECORDS_PER_ARCHIVE`` records."""
    while True:
        archive = itertools.islice(records, RECORDS_PER_ARCHIVE)
        sample, size = [], 0
        for record in archive:
            sample.append(record)
            size += len(record)
            if size > SAMPLE_BYTES:
                break
        if not sample:
            return
        trained = dictionary_of(sample)
        content = trained.as_bytes() if trained else b""
        yield struct.pack("<II", DICTIONARY if trained else SKIPPABLE[0], len(content)) + content
        compressor = zstandard.ZstdCompressor(dict_data=trained) if trained else zstandard.ZstdCompressor()
        for record in itertools.chain(sample, archive):
            yield compressor.compress(record)


def frames(data: memoryview) -> Iterator[tuple[bytes, str | None]]:
    """Contents of the frames of an archive, each with None or with why it can't be read; a broken frame ends the archive."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            yield b"", "the archive ends inside a frame"
            return
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY:
                content = bytes(data[8: 8 + size])
                if content[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, content = decompressor.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                chunk = data[at: at + CHUNK]
                content.append(frame.decompress(chunk))
                at += len(chunk) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield b"", f"unreadable frame: {error}"
            return
        yield b"".join(content), None if frame.eof else "the archive ends inside a frame"


def header_fields(lines: bytes) -> dict[str, str]:
    """Headers by their name in lower case."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """Values of a record in the order of the schema, without the archive; ``error`` says what is wrong with it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    identity = [fields.get("warc-record-id", "").strip("<>") or None, fields.get("warc-type"), fields.get("warc-target-uri")]
    length = fields.get("content-length", "")
    block, end = (rest[:int(length)], rest[int(length):]) if length.isdecimal() else (b"", b"")
    answer, _, payload = block.partition(b"\r\n\r\n")
    stated = header_fields(answer).get("content-length", "")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
    error = None
    if not head.startswith(b"WARC/1."):
        error = "no WARC version"
    elif not identity[0] or not identity[1] or "warc-date" not in fields:
        error = "a required header is missing"
    elif end != b"\r\n\r\n":
        error = "the length differs from Content-Length"
    elif identity[1] not in ("response", "revisit"):
        return (*identity, block, len(block), None, None, None)
    elif identity[1] == "response" and stated != str(len(payload)):
        error = "the payload's length differs from the answer's Content-Length"
    elif algorithm != "sha1" or len(digest) != 32 or identity[1] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest.upper():
        error = "the payload differs from its digest"
    elif identity[1] == "revisit" and not (refers_to and stated.isdecimal()):
        error = "a revisit without the record or the length of its payload"
    if error:
        return (*identity, None, None, None, None, error)
    return (*identity, None if refers_to else payload, int(stated), base64.b32decode(digest.upper()).hex(), refers_to, None)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html",
                   least_revisited: int = LEAST_REVISITED, crawled_at: dt.datetime | None = None) -> None:
    """Write one record for each page as archives below ``path``, a folder that must not exist yet.

    Of equal payloads of ``least_revisited`` bytes or more, only that with the
    largest id is stored (the ``response``); the others are written as
    ``revisit`` records that refer to it.  Rows that share payload and largest id are all stored.
    A null page is an empty payload, a null id an id without number; other
    columns are not used.  An empty table gives a folder without archives.
    """
    date = f"{crawled_at or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("rank"), F.col(url).alias("url"), payload.alias("payload"))
    digested = rows.withColumn("digest", F.sha1("payload"))
    repeated = (
        digested.where(F.length("payload") >= least_revisited).groupBy("digest")
        .agg(F.max("rank").cast("string").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "kept")
    )
    stored = store_columns(repeated)
    if stored.count() <= BROADCAST_ROWS:
        joined = digested.join(F.broadcast(stored), "digest", "left")
    else:  # copies of one page are spread over many tasks
        spread = stored.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = digested.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(spread, ["digest", "salt"], "left")
    revisited = F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for number, address, content, digest, kept in zip(*batch.columns):
                    refers_to = ID_PREFIX + kept.as_py() if kept.is_valid else None
                    yield record_bytes(f"{ID_PREFIX}{number.as_py() or ''}", address.as_py(), content.as_py(), digest.as_py(), refers_to, date)

        return in_batches(((frame,) for frame in archive_frames(records())), pa.schema({"frame": pa.binary()}))

    archived = joined.select("id", "url", "payload", "digest", revisited.alias("kept")).mapInArrow(written, "frame binary")
    # a new file starts where a new dictionary does
    archived.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE + 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``.

    A revisit has no ``payload``; its length and digest are those of the
    payload it refers to.  A record that fails a check (version, required
    headers, lengths, digest) or can't be decompressed has an ``error`` and no
    payload.  An archive is read whole by one task.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for archive, content in zip(*batch.columns):
                for record, fault in frames(memoryview(content.as_buffer())):
                    yield archive.as_py(), *((*[None] * 7, fault) if fault else parse_record(record))

    schema = to_arrow_schema(T.StructType.fromDDL(RECORD_SCHEMA))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(lambda batches: in_batches(records(batches), schema), RECORD_SCHEMA)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed page to archives in the shared folder and list their records as read back; a faulty record fails the query."""
    path = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda uri: F.substring_index(uri, ":", -1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.when(F.col("error").isNull(), F.col("payload_digest")).otherwise(F.raise_error("error")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
