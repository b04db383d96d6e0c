"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one ``.warc.zst`` file. Its records are grouped into frames that decompress on their
own, and a table at its end lists the frames' sizes (the public seekable format: ordinary
decoders skip the table and see one long WARC file). The manifest maps every page to its
bundle, frame and place in the frame, so one record can be read without the rest.

Pages with equal payloads are stored once: the smallest page id gets the response record, the
others get revisit records that refer to it.
"""
from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.session import run_folder, stored
from shopreel.sources.tables import read_table

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and uri[6:7] != "/" else uri)


class BundleWriter:
    """Writes byte strings into frames and ends the file with the seek table."""

    def __init__(self, out: BinaryIO, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self._out, self._limit, self._zstd = out, frame_bytes, zstandard.ZstdCompressor(level=level)
        self._records: list[bytes] = []
        self._size = 0
        self._frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Store one record; returns its frame's number and its offset in the decompressed frame."""
        if self._size and self._size + len(record) > self._limit:
            self._end_frame()
        place = len(self._frames), self._size
        self._records.append(record)
        self._size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self._zstd.compress(b"".join(self._records))
        self._out.write(packed)
        self._frames.append((len(packed), self._size))
        self._records, self._size = [], 0

    def finish(self) -> None:
        if self._size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames) + struct.pack("<IBI", len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file: BinaryIO):
        self._file, self._zstd = file, zstandard.ZstdDecompressor()
        end = file.seek(0, io.SEEK_END)
        file.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        file.seek(end - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
        self._starts = [0]
        for packed, _ in sizes:
            self._starts.append(self._starts[-1] + packed)

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, number: int) -> bytes:
        self._file.seek(self._starts[number])
        return self._zstd.decompress(self._file.read(self._starts[number + 1] - self._starts[number]))


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, and no payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """WARC fields, HTTP fields, payload and end of the record that begins at ``at``."""
    def fields(begin: int, end: int) -> dict[str, str]:
        lines = data[begin:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines)
    head = data.index(b"\r\n\r\n", at)
    warc = fields(at, head)
    end = head + 4 + int(warc["Content-Length"])
    http = data.index(b"\r\n\r\n", head + 4)
    return warc, fields(head + 4, http), data[http + 4:end], end + 4


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, least_shared: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes every page into bundles under ``folder``, one for each part of the table; returns the manifest.

    Only page ids and digests are compared across the table; the pages themselves stay where they are
    read, unless there are too many revisits to send their ids to every task.
    A NULL html is an empty payload. Payloads of fewer than ``least_shared`` bytes are never
    shared. Rows that repeat a page id each get a record. A page without an id revisits one that has an id. A task that runs twice writes the same
    bundle again, which then replaces itself.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha2(html, 256)).alias("digest")
    digests = pages.select("page_id", digest, F.octet_length(html).cast("long").alias("bytes"))
    first = digests.where(F.col("bytes") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = stored(digests.join(first.where("n > 1 AND refers_to IS NOT NULL"), "digest").where("page_id IS NULL OR page_id > refers_to")
                      .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct(), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    dealt = (pages.select("page_id", "url", "html", digest).join(revisits, same, "left").drop("digest", "_page", "_digest")
             .sortWithinPartitions("page_id", "url", "html"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.zst"
        partial = f"{path}/.{name}.{uuid.uuid4().hex}"
        with system.open_output_stream(partial, compression=None) as out:
            bundle = BundleWriter(out)
            while batch is not None:
                rows = []
                for page_id, url, text, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    rows.append((page_id, name, *bundle.add(build_record(page_id, url, (text or "").encode(), refers_to, date))))
                yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset"]).astype({"page_id": "Int64"})
                batch = next(batches, None)
            bundle.finish()
        system.move(partial, f"{path}/{name}")

    return stored(dealt.mapInPandas(write, "page_id long, bundle string, frame int, offset long"), "manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's bundles, read from the files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch["bundle"]:
                with system.open_input_file(f"{path}/{name}") as file:
                    bundle = BundleReader(file)
                    for number in range(len(bundle)):
                        data, at, rows = bundle.frame(number), 0, []
                        while at < len(data):
                            warc, http, payload, at = parse_record(data, at)
                            digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                            if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {name}")
                            rows.append((_page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), int(http["Content-Length"]), digest,
                                         warc["WARC-Type"], _page(warc.get("WARC-Refers-To"))))
                        yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                                          "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})
    bundles = manifest.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count()), "bundle").mapInPandas(read, RECORD)


def read_page(folder: str, bundle: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record's WARC fields and payload, decompressing only its frame."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{bundle}") as file:
        warc, _, payload, _ = parse_record(BundleReader(file).frame(frame), offset)
    return warc, payload


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages (under a new shared folder by default) and list the records read back."""
    folder = folder or run_folder(spark, "warc")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
