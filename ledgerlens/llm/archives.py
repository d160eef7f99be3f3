"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with two frames that Zstandard readers skip: the place of every record (frame,
offset within it, length) and a seek table of frame sizes.  One record is then
read by decompressing one frame.  Bundles are written and read by Spark, so they
can lie in any store it reaches.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored

# Magic numbers of the Zstandard format and of its seekable variant.
SKIPPABLE_INDEX = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE = (0x8F92EAB1).to_bytes(4, "little")
# Payloads below this size are always stored in full.
LEAST_REVISIT_BYTES = 100


def deduplicate(pages: DataFrame) -> DataFrame:
    """Adds ``digest``, ``size`` and ``refers_to``: the smallest ``page_id``
    with the same payload, if that is another page and the payload has at least
    100 bytes.  A NULL payload counts as empty."""
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.sha2(F.col("html").cast("binary"), 256).alias("digest"), F.octet_length("html").cast("long").alias("size")
    )
    repeated = stored(
        keyed.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "archives",
    )
    return keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", "size",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"),
    )


def warc_record(page_id: int | None, url: str | None, html: str, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + html.encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Payload-Length", str(size)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def bundle(records: Iterable[tuple[str, bytes]], frame_bytes: int, bundle_bytes: int) -> Iterator[bytes]:
    """Seekable bundles of (identifier, record) pairs, each without its last
    four bytes, the magic number ``SEEKABLE``."""
    compressor = zstandard.ZstdCompressor(level=3)
    frames, sizes, places, open_frame, offset = [], [], [], [], 0

    def close_frame() -> None:
        nonlocal open_frame, offset
        if open_frame:
            frames.append(compressor.compress(b"".join(open_frame)))
            sizes.append((len(frames[-1]), offset))
            open_frame, offset = [], 0

    def close_bundle() -> bytes:
        index = zstandard.compress(json.dumps(places).encode())
        table = b"".join(struct.pack("<II", *size) for size in [*sizes, (len(index) + 8, 0)])
        return b"".join([
            *frames,
            struct.pack("<II", SKIPPABLE_INDEX, len(index)), index,
            struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9), table, struct.pack("<IB", len(sizes) + 1, 0),
        ])

    for identifier, record in records:
        places.append((identifier, len(frames), offset, len(record)))
        open_frame.append(record)
        offset += len(record)
        if offset >= frame_bytes:
            close_frame()
            if sum(size for size, _ in sizes) >= bundle_bytes:
                yield close_bundle()
                frames, sizes, places = [], [], []
    close_frame()
    if frames:
        yield close_bundle()


class Bundle:
    """Random access to the records of a whole bundle."""

    def __init__(self, content: bytes):
        if content[-4:] != SEEKABLE:
            raise ValueError("not a seekable bundle")
        self.content = content
        frames = int.from_bytes(content[-9:-5], "little")
        table = struct.unpack(f"<{2 * frames}I", content[-9 - 8 * frames : -9])
        self.starts = [0]
        for size in table[::2]:
            self.starts.append(self.starts[-1] + size)
        index = zstandard.decompress(content[self.starts[-2] + 8 : self.starts[-1]])
        self.places = json.loads(index)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.content[self.starts[number] : self.starts[number + 1]])

    def record(self, identifier: str) -> bytes:
        """The first record with this identifier."""
        number, offset, length = next(p[1:] for p in self.places if p[0] == identifier)
        return self.frame(number)[offset : offset + length]

    def records(self) -> Iterator[bytes]:
        current, frame = -1, b""
        for _, number, offset, length in self.places:
            if number != current:
                current, frame = number, self.frame(number)
            yield frame[offset : offset + length]


def write_archives(pages: DataFrame, path: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 32 << 20) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles below ``path``,
    one file each.  Rows that repeat a page id and its payload are stored as
    often as they occur."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for small in range(0, part.num_rows, 256) for row in part.slice(small, 256).to_pylist())
        records = ((str(row["page_id"]), warc_record(**row, date=date)) for row in rows)
        for content in bundle(records, frame_bytes, bundle_bytes):
            yield pa.record_batch([pa.array([content], pa.binary())], names=["content"])

    bundles = deduplicate(pages).mapInArrow(write, "content binary")
    # Each row is a file of its own, and the magic number ends each row.
    bundles.select(F.col("content").cast("string")).write.options(
        maxRecordsPerFile=1, lineSep=SEEKABLE.decode("latin-1"), encoding="ISO-8859-1"
    ).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: ``page_id``, ``url``, ``record_type``,
    ``payload`` (empty for a revisit), ``payload_bytes``, ``payload_digest`` and
    ``refers_to``.  Size and digest are those of the full payload; for responses
    they are taken from the payload itself."""
    schema = "page_id long, url string, record_type string, payload binary, length long, digest string, refers_to long"

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for content in part.column("content"):
                rows = []
                for record in Bundle(content.as_py()).records():
                    head, payload = parse_record(record)
                    rows.append({
                        "page_id": page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
                        "record_type": head["WARC-Type"], "payload": payload, "length": int(head["X-Payload-Length"]),
                        "digest": head["WARC-Payload-Digest"].removeprefix("sha256:"), "refers_to": page(head.get("WARC-Refers-To")),
                    })
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, ARCHIVE_ROWS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, ARCHIVE_ROWS)

    full = F.col("record_type") == "response"
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
        .mapInArrow(read, schema)
        .select("page_id", "url", "record_type", "payload",
                F.when(full, F.octet_length("payload")).otherwise(F.col("length")).cast("long").alias("payload_bytes"),
                F.when(full, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"), "refers_to")
    )


ARCHIVE_ROWS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
    ("length", pa.int64()), ("digest", pa.string()), ("refers_to", pa.int64()),
])
