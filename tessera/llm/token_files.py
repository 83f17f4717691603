"""Token-id files made of independent zstandard frames with a trailing seek table.

Every document is one frame.  After the frames come two skippable frames that
any zstandard reader passes over: the documents' keys (an Arrow stream), then
the seek table with each frame's compressed size, plain size and checksum.  A
reader fetches the two tables and decompresses only the documents asked for.

Layout of the seek table (little-endian): magic 0x184D2A5E, byte length, one
``(compressed, plain, checksum)`` triple of 32-bit numbers per frame, the
number of frames, a descriptor byte (0x80: checksums present) and the magic
number 0x8F92EAB1.  The checksum is the low half of the plain bytes' XXH64.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import default_tokenizer, encoder
from tessera.llm.shards import new_file, new_folder, open_file, open_new
from tessera.session import read_table

TABLE_MAGIC, KEYS_MAGIC, END_MAGIC = 0x184D2A5E, 0x184D2A5D, 0x8F92EAB1
CHECKSUMS = 0x80
END_ID = 2
DOCS_PER_STEP = 512


class TokenFileWriter:
    """Writes one file, a document at a time."""

    def __init__(self, path: str, dtype: str):
        self.path, self.dtype = path, np.dtype(dtype)
        self._out, self._zip = open_new(path), zstandard.ZstdCompressor(level=1, write_content_size=True)
        self._keys, self._frames, self.n_ids = [], [], 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        plain = ids.astype(self.dtype).tobytes()
        packed = self._zip.compress(plain)
        self._out.write(packed)
        self._keys.append(key)
        self._frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.n_ids += len(ids)

    def close(self) -> None:
        keys = pa.table({"key": pa.array(self._keys, pa.int64())}).replace_schema_metadata({"ids": self.dtype.str})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, keys.schema) as stream:
            stream.write_table(keys)
        body = sink.getvalue().to_pybytes()
        self._out.write(struct.pack("<II", KEYS_MAGIC, len(body)) + body)
        table = np.array(self._frames, "<u4").tobytes()
        self._out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table)
        self._out.write(struct.pack("<IBI", len(self._frames), CHECKSUMS, END_MAGIC))
        self._out.close()


def read_token_file(path: str, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray | None]]:
    """Yield ``(key, n_ids, ids)`` in file order; ids is None for keys not in ``wanted``.

    Frames of unwanted documents are neither read nor decompressed.  A frame
    whose bytes don't match its checksum raises ``ValueError``.
    """
    with open_file(path) as f:
        size = f.size()
        f.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != END_MAGIC:
            raise ValueError(f"{path} doesn't end with a seek table")
        f.seek(size - 9 - 12 * n)
        table = np.frombuffer(f.read(12 * n), "<u4").reshape(n, 3)
        at = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        f.seek(int(at[-1]) + 8)
        keys = pa.ipc.open_stream(f.read(size - 9 - 12 * n - 8 - int(at[-1]) - 8)).read_all()
        dtype = np.dtype(keys.schema.metadata[b"ids"].decode())
        unzip = zstandard.ZstdDecompressor()
        f.seek(0)
        for i, key in enumerate(keys["key"].to_pylist()):
            packed, plain, check = map(int, table[i])
            if wanted is not None and key not in wanted:
                yield key, plain // dtype.itemsize, None
                continue
            if f.tell() != at[i]:
                f.seek(int(at[i]))
            data = unzip.decompress(f.read(packed), max_output_size=max(plain, 1))
            if len(data) != plain or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
                raise ValueError(f"{path}: frame {i} is damaged")
            yield key, len(data) // dtype.itemsize, np.frombuffer(data, dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = END_ID,
                      key: str = "doc_id", text: str = "text", control: bool = False) -> DataFrame:
    """Encode ``docs`` and write their ids in ascending key order, one file per task.

    ``control`` lets control tokens' strings in a text stand for the tokens.
    A null text is encoded as empty, so its frame holds the end id alone; null
    keys come first and repeated keys each keep a frame.  Returns one row per
    file: ``path``, ``n_docs``, ``n_ids`` and ``start``, the ids in all files
    before it.  The files' own order is that of the keys.
    """

    def write(batches):
        use = encoder(tokenizer, control)
        end = np.array([] if end_id is None else [end_id], "<u4").tobytes()
        out, n, low = None, 0, None
        for batch in batches:
            for i in range(0, batch.num_rows, DOCS_PER_STEP):
                part = batch.slice(i, DOCS_PER_STEP)
                keys = part.column(0).to_pylist()
                if out is None:
                    out = TokenFileWriter(new_file(folder, ".ids.zst"), "<u2" if use.id_limit <= 1 << 16 else "<u4")
                    low = keys[0]
                for k, ids in zip(keys, use.encode(part.column(1).to_pylist())):
                    out.add(k, np.frombuffer(ids + end, "<u4"))
                n += len(keys)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [out.path], "low": pa.array([low], pa.int64()), "n_docs": [n], "n_ids": [out.n_ids]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    files = ordered.sortWithinPartitions("key").mapInArrow(write, "path string, low long, n_docs long, n_ids long").collect()
    start, rows = 0, []
    for f in sorted(files, key=lambda f: (f["low"] is not None, f["low"])):
        rows.append((f["path"], f["n_docs"], f["n_ids"], start))
        start += f["n_ids"]
    return docs.sparkSession.createDataFrame(rows, "path string, n_docs long, n_ids long, start long")


def read_token_files(files: DataFrame, wanted: Collection[int] | None = None) -> DataFrame:
    """One row per (wanted) document of the files: ``key``, ``start``, ``n_ids`` and its ``ids`` as 32-bit bytes."""

    def read(batches):
        for batch in batches:
            for f in batch.to_pylist():
                rows, size, start = [], 0, f["start"]
                for key, n, ids in read_token_file(f["path"], wanted):
                    if ids is not None:
                        rows.append((key, start, n, ids.astype("<u4").tobytes()))
                        size += n
                    start += n
                    if size > 1 << 20 or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return files.select("path", "start").mapInArrow(read, "key long, start long, n_ids long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    key, start, n, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
        names=["key", "start", "n_ids", "ids"])


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and report each document's place and checksum."""
    files = write_token_files(read_table(spark, data_dir, "documents"), new_folder(spark, "token-files"),
                              default_tokenizer(), control=True)
    return read_token_files(files).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
