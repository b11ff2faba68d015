"""Token ids in binary shard files, compressed document by document with one shared dictionary.

A shard (``ids-<number>-<attempt>.tok``) holds the documents of one range of ids in
ascending order::

    magic | sha256 of the dictionary | one zstandard frame per document | index | index length

The index is an Arrow table of document id, frame offset and number of tokens, so a single
document is read by two short reads.  Each frame holds the ids as little-endian unsigned
integers, of 16 bits where the vocabulary allows it, else of 32.  The dictionary, trained on
serialized id arrays, lets even short documents compress well.  It lies beside the shards as
``<sha256>.dict``.
"""

from __future__ import annotations

import hashlib
import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendmart.llm.samples import sample_texts
from spendmart.llm.word_ids import word_ids
from spendmart.session import new_run_dir, stage

MAGIC = b"TOKIDS01"
SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
#: What the trainer needs at least.
LEAST_TEXTS, LEAST_BYTES = 10, 1 << 10


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)


def train_dictionary(docs: DataFrame, tokenizer: str, width: int) -> bytes:
    """A dictionary trained on the ids of about SAMPLE_TEXTS texts, picked by hash.

    Texts over SAMPLE_CHARS characters are passed over here: they compress well without
    one.  Of few ids, the dictionary is small; under LEAST_TEXTS texts, it is empty.
    """
    ids = word_ids(tokenizer)
    arrays = [np.frombuffer(ids.encode(t), "<u4").astype(f"<u{width}").tobytes() for t in sample_texts(docs, SAMPLE_TEXTS, SAMPLE_CHARS)]
    size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    if len(arrays) < LEAST_TEXTS or size < LEAST_BYTES:
        return b""
    return zstandard.train_dictionary(size, arrays).as_bytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Write the ids of every text to shards under ``folder``; returns one row per shard.

    ``docs`` needs ``doc_id`` and ``text``.  A missing text is an empty one, ``end_id`` is
    appended to each, rows without a ``doc_id`` come first, and rows with equal ids are kept
    in the order of their texts.  An empty table gives no shards.  A task that runs again
    writes a new file, and the returned table names the one that counts.
    """
    spark = docs.sparkSession
    width = 2 if word_ids(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
    trained = train_dictionary(docs, tokenizer, width)
    sha = hashlib.sha256(trained).digest()
    fs, root = open_folder(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{sha.hex()}.dict") as out:
        out.write(trained)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, task = word_ids(tokenizer), TaskContext.get()
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        end = b"" if end_id is None else struct.pack("<I", end_id)
        fs, root = open_folder(folder)
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.tok"
        index: list[tuple] = []
        at, tokens, out = len(MAGIC) + 32, 0, None
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(f"{root}/{name}")
                out.write(MAGIC + sha)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = np.frombuffer(ids.encode(text) + end, "<u4")
                frame = pack.compress(own.astype(f"<u{width}").tobytes())
                out.write(frame)
                index.append((None if pd.isna(doc_id) else int(doc_id), at, len(own)))
                at, tokens = at + len(frame), tokens + len(own)
        if out is None:
            return
        doc_ids, offsets, counts = zip(*index, strict=True)
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "at": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        packed = io.BytesIO()
        with pa.ipc.new_stream(packed, table.schema) as to:
            to.write_table(table)
        out.write(packed.getvalue() + struct.pack("<QI", packed.tell(), width))
        out.close()
        yield pd.DataFrame({"shard": [task.partitionId()], "file": [name], "n_docs": [len(index)], "n_tokens": [tokens]})

    shards = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(write, "shard long, file string, n_docs long, n_tokens long")
    )
    return stage(spark, shards, new_run_dir(spark, "token-files"), "shards")


class Shard:
    """An open shard: its index, and any document's ids."""

    def __init__(self, folder: str, name: str):
        fs, root = open_folder(folder)
        self.file = fs.open_input_file(f"{root}/{name}")
        size = self.file.size()
        self.index_bytes, self.width = struct.unpack("<QI", self.file.read_at(12, size - 12))
        self.end = size - 12 - self.index_bytes
        self.index = pa.ipc.open_stream(self.file.read_at(self.index_bytes, self.end)).read_all()
        sha = self.file.read_at(32, len(MAGIC))
        with fs.open_input_file(f"{root}/{sha.hex()}.dict") as f:
            trained = f.read()
        if hashlib.sha256(trained).digest() != sha:
            raise ValueError(f"the dictionary beside {name} isn't the one it was written with")
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)

    def ids(self, row: int) -> np.ndarray:
        """Ids of the document in this row of the index."""
        at = self.index["at"]
        until = at[row + 1].as_py() if row + 1 < len(at) else self.end
        frame = self.file.read_at(until - at[row].as_py(), at[row].as_py())
        return np.frombuffer(self.unpack.decompress(frame), f"<u{self.width}").astype("<u4")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    starts, total = {}, 0
    for r in shards.select("shard", "n_tokens").orderBy("shard").toLocalIterator():  # one row per file
        starts[r["shard"]] = total
        total += r["n_tokens"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, name in zip(batch["shard"], batch["file"], strict=True):
                held = Shard(folder, name)
                counts = held.index["n_tokens"].to_numpy()
                yield pd.DataFrame({
                    "doc_id": held.index["doc_id"].to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get),
                    "start": starts[shard] + np.cumsum(counts) - counts,
                    "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(held.ids(i)) for i in range(len(counts))],
                })

    return shards.select("shard", "file").repartition(max(1, len(starts))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
