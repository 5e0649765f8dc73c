"""Web pages archived as WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each holding a group of records,
and ends with a seek table in a skippable frame: the compressed and plain size of
every frame. Plain decompressors read a bundle from end to end; ``read_record``
reads one record by decompressing a single frame.

The index that ``write_archives`` returns maps every record to its bundle, its frame
and the place inside the frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle, whole_text
from promorank.session import work_dir

#: A frame is closed once its records reach this size.
FRAME_BYTES = 1 << 20
#: Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Magic numbers of a skippable frame and of the seek table at its end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start long, length long"


def warc_record(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit leaves the payload to the response it refers to. A page without id is ``None``."""
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", str(len(payload))),
            ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(body)))]
    if refers_to is not None:
        head[5:5] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                     ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and content of the record at ``start``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    body = end + 4
    stop = body + int(head["Content-Length"])
    return head, data[body:stop], stop + 4


def store_of(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path inside it."""
    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


class BundleWriter:
    """Writes records to a bundle, frame by frame; the file appears with the first frame."""

    def __init__(self, bundle: str):
        self.bundle, self.file = bundle, None
        self.tool = zstandard.ZstdCompressor(level=3)
        self.held, self.frames = bytearray(), []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Take a record and return its bundle, frame, start and length."""
        if len(self.held) >= FRAME_BYTES:
            self.end_frame()
        place = (self.bundle, len(self.frames), len(self.held), len(record))
        self.held += record
        return place

    def end_frame(self) -> None:
        if self.file is None:
            store, path = store_of(self.bundle)
            store.create_dir(path.rsplit("/", 1)[0], recursive=True)
            self.file = store.open_output_stream(path, compression=None)
        packed = self.tool.compress(bytes(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self.end_frame()
        if self.file is not None:
            self.file.write(seek_table(self.frames))
            self.file.close()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, plain) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    return zstandard.ZstdDecompressor().decompressobj().decompress(file.read(size))


def read_record(bundle: str, frame: int, start: int) -> tuple[dict[str, str], bytes]:
    """Headers and content of one record, by its place in the index."""
    store, path = store_of(bundle)
    with store.open_input_file(path) as file:
        return parse_record(read_frame(file, *read_seek_table(file)[frame]), start)[:2]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` (null for responses).

    Of equal payloads of at least ``REVISIT_BYTES`` the largest page_id is the
    response. Only digests and ids are gathered to find them.
    """
    rows = pages.select("page_id", whole_text("url").alias("url"), whole_text("html").cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = (rows.filter(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").drop("copies"))
    refers_to = F.when(F.col("page_id") != F.col("response"), F.col("response"))
    return rows.join(repeated, "digest", "left").withColumn("refers_to", refers_to).drop("response")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as bundles under ``folder`` and return the index of their records.

    ``pages`` has ``page_id``, ``url`` and ``html``; null texts are empty. Each task
    writes one bundle under a name of its own attempt, and only bundles named in the
    index count, so a repeated task leaves nothing half written in the result. Rows
    with a null or repeated page_id get a record each. An empty table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        writer = BundleWriter(f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst")
        for batch in batches:
            rows = zip(*(batch[c] for c in columns))
            places = [writer.add(warc_record(*(value.as_py() for value in row))) for row in rows]
            bundle, frame, start, length = zip(*places) if places else ((),) * 4
            yield pa.record_batch([batch["page_id"], pa.array(bundle, pa.string()), pa.array(frame, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64())],
                                  names=["page_id", "bundle", "frame", "start", "length"])
        writer.close()

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return settle(mark_revisits(pages).select(*columns).mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles named in an index, read back from the files.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``content`` (empty for revisits). Frames are read one by one, by many tasks.
    """
    # The table of frames is tiny but stands for all archives, so its size must not decide the number of tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("bundle", "frame").distinct().repartition(tasks, "bundle", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[str, list[int]] = {}
            for row in batch.to_pylist():
                wanted.setdefault(row["bundle"], []).append(row["frame"])
            for bundle, numbers in wanted.items():
                store, path = store_of(bundle)
                with store.open_input_file(path) as file:
                    places = read_seek_table(file)
                    for frame in sorted(numbers):
                        columns = zip(*records(read_frame(file, *places[frame])))
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def records(data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            head, content, at = parse_record(data, at)
            refers_to = head.get("WARC-Refers-To")
            yield (page_of(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                   refers_to and page_of(refers_to), head["WARC-Payload-Digest"].removeprefix("sha1:"),
                   int(head["WARC-Payload-Length"]), content)

    def page_of(name: str) -> int | None:
        page = name.removeprefix("<urn:page:").removesuffix(">")
        return None if page == "None" else int(page)

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "content"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return frames.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_digest string, payload_bytes long, content binary")


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back from the bundles.

    Size and digest of a response are taken from the content that was read.
    """
    index = write_archives(corpus_table(spark, root, "pages"), work_dir(spark, "archives"))
    response = F.col("record_type") == "response"
    return (read_archives(index)
            .select("page_id", F.when(response, F.length("content")).otherwise(F.col("payload_bytes")).cast("long")
                    .alias("payload_bytes"),
                    F.when(response, F.sha1("content")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                    "record_type", "refers_to"))
