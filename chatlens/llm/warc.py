"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at the
end of each file lists the frames' sizes, so a reader fetches one frame, and a
catalog maps every record to its file, frame and offset within the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.session import scratch_path
from chatlens.sources.tables import table_path

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
LEVEL = 3

# The seekable format: a skippable frame with one entry per frame and a nine-byte footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CATALOG = "page_id long, file string, frame int, offset int, length int"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit names the record that has its payload and carries none itself."""
    body = payload if refers_to is None else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of the given compressed and plain sizes."""
    entries = b"".join(struct.pack("<II", *pair) for pair in sizes)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)


def read_seek_table(source) -> list[tuple[int, int, int]]:
    """Place, compressed size and plain size of each frame of an open bundle."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(source.size() - 9 - 8 * count)
    entries = source.read(8 * count)
    frames, at = [], 0
    for packed, plain in struct.iter_unpack("<II", entries):
        frames.append((at, packed, plain))
        at += packed
    return frames


def read_frame(source, frame: tuple[int, int, int]) -> bytes:
    """Decompress one frame."""
    source.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(source.read(frame[1]), max_output_size=frame[2])


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, body and end of the record at ``at``."""
    stop = data.index(b"\r\n\r\n", at)
    lines = data[at:stop].decode().split("\r\n")[1:]
    head = dict(line.split(": ", 1) for line in lines)
    body = stop + 4
    end = body + int(head["Content-Length"])
    return head, data[body:end], end + 4


class _Bundle:
    """Writes one file of frames; its name is unique to the task attempt, so a repeated task never mixes with another."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.name = name
        self.out = store.open_output_stream(f"{folder}/{name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.held = 0
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.held and self.held + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.sizes), self.held, len(record)
        self.parts.append(record)
        self.held += len(record)
        return place

    def flush(self) -> None:
        if self.parts:
            packed = zstandard.ZstdCompressor(level=LEVEL).compress(b"".join(self.parts))
            self.out.write(packed)
            self.sizes.append((len(packed), self.held))
            self.written += len(packed)
            self.parts, self.held = [], 0

    def close(self) -> None:
        self.flush()
        self.out.write(seek_table(self.sizes))
        self.out.close()


def _write(uri: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_of(uri)
        task = TaskContext.get()
        bundle, files = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle is not None:
                        bundle.close()
                    bundle = _Bundle(store, folder, f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{files}.warc.zst")
                    files += 1
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                record = warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
                rows.append((page_id.as_py(), bundle.name, *bundle.add(record)))
            names = ["page_id", "file", "frame", "offset", "length"]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        if bundle is not None:
            bundle.close()

    return write


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into bundles below ``folder`` and return their catalog.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Of pages with equal payloads of
    at least ``least_revisit_bytes`` bytes, the one with the smallest id has the
    payload and the others refer to it.  A null html is an empty payload; rows with a
    null page_id are left out, and rows that repeat one are written each.  The catalog
    has ``page_id, file, frame, offset, length``, the last two within the frame.
    """
    store, path = store_of(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce("html", F.lit(""))
    named = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"), F.sha1(payload).alias("_digest")
    )
    equal = named.where(F.octet_length("html") >= least_revisit_bytes).groupBy(F.col("_digest").alias("_same"))
    equal = cut_lineage(equal.agg(F.min("page_id").alias("_first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = named.join(small_side(equal), F.col("_digest") == F.col("_same"), "left")
    refers_to = F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to")
    return cut_lineage(joined.select("page_id", "url", "html", refers_to).mapInArrow(_write(folder), _CATALOG))


def _read(uri: str):
    number = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_of(uri)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_file(f"{folder}/{name}") as source:
                    for frame in read_seek_table(source):
                        data, at, rows = read_frame(source, frame), 0, []
                        while at < len(data):
                            head, body, at = parse_record(data, at)
                            kind, size = head["WARC-Type"], int(head["X-Payload-Length"])
                            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                            if kind == "response" and (payload_digest(body), len(body)) != (digest, size):
                                raise ValueError(f"{name}: {head['WARC-Record-ID']} is damaged")
                            other = head.get("WARC-Refers-To")
                            rows.append((number(head["WARC-Record-ID"]), size, digest, kind, number(other) if other else None))
                        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return read


def read_archives(catalog: DataFrame, folder: str) -> DataFrame:
    """Read every record of the catalog's files and check payloads against their digests."""
    files = catalog.select("file").distinct()
    return files.repartition("file").mapInArrow(_read(folder), _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list the records read back."""
    archives = scratch_path(spark, "archives")
    catalog = write_archives(spark.read.parquet(table_path(folder, "pages")), archives)
    return read_archives(catalog, archives)
