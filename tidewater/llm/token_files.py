"""Token ids in binary files that give any token without decoding a block.

The ids of a file are directly addressable codes.  An id is split into chunks of
eight bits.  Level 0 holds the lowest chunk of every id, level 1 the next chunk
of the ids that need one, and so on.  Beside each level, a bitmap tells which of
its ids continue, and a directory of counts gives the rank of a bit, which is the
id's position in the next level.

A file is laid out as: the magic word; a header of 64-bit numbers (documents,
levels, then per level the number of chunks); document ids and the end of each
document in tokens (64-bit); then per level its directory (64-bit, the ones
before each block of ``BLOCK`` bits), its bitmap and its chunks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import ID, encoder, tokenizer_json
from tidewater.llm.frames import stored
from tidewater.session import work_root
from tidewater.sources.lake import ObjectStore

MAGIC = b"TOKENDAC"
WIDE = np.dtype("<i8")
BLOCK = 512
#: Tokens after which a file is closed, and texts encoded or tokens read at once.
FILE_TOKENS = 8_000_000
TEXTS = 64
READ_TOKENS = 1_000_000


def filesystem(uri: str, store: ObjectStore | None = None) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder or file that all executors reach, and the path in it.

    ``store`` has the settings of ``s3a://`` addresses; without it, those of the machine hold.
    """
    if uri.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith("s3a://"):
        settings = {} if store is None else {
            "access_key": store.access_key, "secret_key": store.secret_key, "scheme": "https" if store.tls else "http",
            "endpoint_override": store.options()["fs.s3a.endpoint"], "force_virtual_addressing": not store.path_style}
        return pa.fs.S3FileSystem(**settings), uri.removeprefix("s3a://")
    return pa.fs.FileSystem.from_uri(uri)


def encoded_file(doc_ids: list[int], ends: list[int], ids: np.ndarray) -> list[bytes]:
    """The parts of a file that holds the documents' ids."""
    levels, rest = [], ids
    while len(rest) or not levels:
        more = rest >> 8
        bits = np.packbits(more > 0, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK // 8), dtype=WIDE) if len(bits) else []
        levels.append((np.concatenate(([0], np.cumsum(ones))).astype(WIDE), bits, rest.astype(np.uint8)))
        rest = more[more > 0]
    header = np.array([len(doc_ids), len(levels), *(len(chunks) for _, _, chunks in levels)], WIDE)
    return [MAGIC, header.tobytes(), np.array(doc_ids, WIDE).tobytes(), np.array(ends, WIDE).tobytes(),
            *(part.tobytes() for level in levels for part in level)]


class TokenFile:
    """Random access to one file; only the bytes asked for are read."""

    def __init__(self, uri: str, store: ObjectStore | None = None):
        files, path = filesystem(uri, store)
        self.file = files.open_input_file(path)
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        docs, levels = self._numbers(len(MAGIC), 2)
        chunks = self._numbers(len(MAGIC) + 16, int(levels))
        at = len(MAGIC) + 16 + 8 * int(levels)
        self.doc_ids = self._numbers(at, int(docs))
        self.ends = self._numbers(at + 8 * int(docs), int(docs))
        at += 16 * int(docs)
        self.levels = []
        for count in map(int, chunks):
            size = -(-count // 8)
            bits = at + 8 * (-(-count // BLOCK) + 1)
            self.levels.append((at, bits, bits + size))
            at = bits + size + count

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * count, at), WIDE)

    def _bits(self, at: int, start: int, stop: int) -> np.ndarray:
        data = np.frombuffer(self.file.read_at(-(-stop // 8) - start // 8, at + start // 8), np.uint8)
        return np.unpackbits(data, bitorder="little")[start % 8: start % 8 + stop - start].astype(bool)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids of the tokens from ``start`` to before ``stop``."""
        ids, places, shift = np.zeros(stop - start, np.int64), np.arange(stop - start), 0
        for directory, bitmap, chunks in self.levels:
            if start == stop:
                break
            ids[places] |= np.frombuffer(self.file.read_at(stop - start, chunks + start), np.uint8).astype(np.int64) << shift
            go_on = self._bits(bitmap, start, stop)
            block = start // BLOCK
            start = int(self._numbers(directory + 8 * block, 1)[0]) + int(self._bits(bitmap, block * BLOCK, start).sum())
            places, shift = places[go_on], shift + 8
            stop = start + len(places)
        return ids


def write_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Encode all texts into files under ``folder``, which every executor must reach.

    The documents lie in ascending order of doc_id over the files in the order of
    their names.  Returns the written list of files: ``path, first`` (tokens in
    all files before it) and ``tokens``.  Null texts are empty, each document
    ends with ``end_id``, rows that repeat a doc_id lie side by side, and rows
    without a doc_id, which nothing could ask for, are left out.  A file gets its
    name when it is complete, so a repeated task does no harm.
    """
    definition, store = tokenizer_json(tokenizer_path), ObjectStore.from_conf(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, files, root = encoder(definition, end_id).encode, *filesystem(folder, store)
        files.create_dir(root, recursive=True)
        part, count = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        data: list[bytes] = []

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // ID.itemsize for x in data]).tolist()
            name, draft = f"tokens-{part:06d}-{count:06d}.dac", f"{root}/.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                for block in encoded_file(doc_ids, ends, np.frombuffer(b"".join(data), ID)):
                    out.write(block)
            files.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "tokens": pa.array([ends[-1]], pa.int64())})

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                ids = encode(rows.column(1).to_pylist())
                doc_ids += rows.column(0).to_pylist()
                data += ids
                size += sum(map(len, ids)) // ID.itemsize
                if size >= FILE_TOKENS:
                    yield close()
                    doc_ids, data, size, count = [], [], 0, count + 1
        if data:
            yield close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    listed = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .mapInArrow(run, "path string, tokens long"), "token-file-list")
    # One row per file of millions of tokens.
    return listed.select("path", (F.sum("tokens").over(Window.orderBy("path")) - F.col("tokens")).alias("first"), "tokens")


def read_documents(files: DataFrame) -> DataFrame:
    """Read every document of the listed files: ``doc_id, start, n_tokens, ids`` (32-bit)."""
    store = ObjectStore.from_conf(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"], store)
                starts = np.concatenate(([0], file.ends[:-1]))
                at = 0
                while at < len(starts):
                    to = max(at + 1, int(np.searchsorted(file.ends, starts[at] + READ_TOKENS, side="right")))
                    ids = file.tokens(int(starts[at]), int(file.ends[to - 1])).astype(ID)
                    cuts = file.ends[at: to - 1] - starts[at]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": file.doc_ids[at:to], "start": starts[at:to] + row["first"],
                        "n_tokens": file.ends[at:to] - starts[at:to],
                        "ids": pa.array([x.tobytes() for x in np.split(ids, cuts)], pa.binary())})
                    at = to

    # A given number of partitions is kept, whereas short rows would otherwise be merged into one task.
    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def written_and_read(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write token files into a new shared folder and return each document as read from them."""
    folder = work_root(docs.sparkSession, "token-files")
    files = stored(write_files(docs, folder, tokenizer_path, end_id), "token-file-starts")
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
