"""Token ids in compressed files from which single documents can be read.

A file is a series of independent zstandard frames followed by a seek table
(the public seekable zstandard format): compressed size, plain size and checksum
of every frame. A frame holds whole documents, about ``FRAME_TOKENS`` ids of
them, as little-endian unsigned integers. Readers fetch the table from the end
of a file, then only the frames that hold the documents they want, and check
each frame against its checksum. Any zstandard tool can unpack a whole file.

Documents lie in ascending id order over all files. ``index`` beside the files
tells where each one starts. Every write attempt has its own file name and only
files named in the index count, so a repeated or lost task leaves no trace in it.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import textarrays
from .columns import id_and_text
from .tokens import encoder

FRAME_TOKENS = 1 << 16
LEVEL = 1

SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80

_INDEX = "doc_id long, file string, width int, position long, n_tokens long"


class FrameWriter:
    """Writes ids of consecutive documents to one open binary file."""

    def __init__(self, out, width: int):
        self._out, self._width, self._entries = out, width, []
        self._compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
        self._waiting: list[np.ndarray] = []
        self._size = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._size += len(ids)
        if self._size >= FRAME_TOKENS:
            self._frame()

    def _frame(self) -> None:
        if self._size:
            plain = np.concatenate(self._waiting).astype(f"<u{self._width}").tobytes()
            packed = self._compressor.compress(plain)
            self._out.write(packed)
            self._entries.append(struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self._waiting, self._size = [], 0

    def finish(self) -> None:
        self._frame()
        table = b"".join(self._entries) + struct.pack("<IBI", len(self._entries), CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


class FrameReader:
    """Reads byte ranges of the plain content; keeps the last frame unpacked."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), dtype="<u4").reshape(-1, 3)
        self._checks = table[:, 2]
        self._packed = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self._plain = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64)])
        self._last, self._content = -1, b""

    def _frame(self, k: int) -> bytes:
        if k != self._last:
            packed = self._file.read_at(int(self._packed[k + 1] - self._packed[k]), int(self._packed[k]))
            self._content = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(self._content) & 0xFFFFFFFF != self._checks[k]:
                raise ValueError(f"frame {k} does not match its checksum")
            self._last = k
        return self._content

    def read(self, begin: int, end: int) -> bytes:
        parts = []
        k = int(np.searchsorted(self._plain, begin, side="right")) - 1
        while begin < end:
            upto = min(end, int(self._plain[k + 1]))
            parts.append(self._frame(k)[begin - self._plain[k]:upto - self._plain[k]])
            begin, k = upto, k + 1
        return b"".join(parts)


def _write(folder: str, tokenizer: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, out, position = f"{uuid.uuid4().hex}.zst", None, 0
        for batch in textarrays.slices(batches, "text", 4 * textarrays.SLICE_BYTES):
            encode = encoder(tokenizer)
            width = 2 if encode.vocabulary <= 1 << 16 else 4
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(posixpath.join(path, name), compression=None)
                writer = FrameWriter(out, width)
            ids, bounds = encode.encode(batch.column("text"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                writer.add(ids[a:b])
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * n), pa.array([width] * n, pa.int32()),
                 pa.array(position + bounds[:-1]), pa.array(np.diff(bounds))],
                names=["doc_id", "file", "width", "position", "n_tokens"])
            position += int(bounds[-1])
        if out is not None:
            writer.finish()
            out.close()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every text and write the ids to ``folder``; returns the index.

    The index has one row per document: doc_id, file, width (bytes per id),
    position (ids before it in its file), n_tokens (with the end id 1) and
    start (ids before it in all files). A null or empty text is just the end
    id. Rows that repeat an id are written one after another. An empty table
    gives an empty index and no file. ``folder`` must be new and reachable from
    all executors, as must the ``tokenizer`` file.
    """
    spark = docs.sparkSession
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(folder, tokenizer), _INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies; ``start`` adds up the sizes of the files before its own."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("at"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("position")).drop("before")


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                some, texts = batch.slice(part, 500), []
                for file, width, position, n in zip(*(some.column(c).to_pylist()
                                                      for c in ("file", "width", "position", "n_tokens"))):
                    if file != name:
                        name, reader = file, FrameReader(system.open_input_file(posixpath.join(path, file)))
                    plain = reader.read(position * width, (position + n) * width)
                    texts.append(np.frombuffer(plain, dtype=f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("start"), some.column("n_tokens"), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return run


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of the index's rows.

    Filter the index first to read only some documents.
    """
    near = index.repartition("file").sortWithinPartitions("file", "position")
    return near.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")
