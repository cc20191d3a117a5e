"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are laid end to end in ascending ``doc_id`` order, each closed by an
end id, and cut into sequences of one fixed length.  A shard is a pair of Arrow
IPC files: ``*.tokens.arrow`` holds fixed-size lists of ids and of mask bits,
the same number of sequences in every record batch but the last, and
``*.documents.arrow`` holds each document's start and length within the shard.
Memory-mapped, any sequence or document is a view of the file; nothing is parsed.

Only a shard's last sequence is padded; its mask is false there.  A shard is
known by the manifest alone, so files of failed or repeated task attempts are
never read.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored
from ledgerwatch.llm.tokens import END_ID, encoder

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 512
MANIFEST_SCHEMA = "part int, file string, n_documents bigint, n_tokens bigint"
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _ShardWriter:
    """Write one shard in record batches, holding no more than one batch of ids."""

    def __init__(self, stem: str, length: int, id_type: np.dtype):
        files, at = opened(stem)
        files.create_dir(posixpath.dirname(at), recursive=True)
        self.length, self.id_type = length, id_type
        schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sinks = [files.open_output_stream(f"{at}.{kind}.arrow") for kind in ("tokens", "documents")]
        self.tokens, self.documents = (pa.ipc.new_file(sink, s) for sink, s in zip(self.sinks, (schema, INDEX_SCHEMA), strict=True))
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0
        self.index: list[tuple] = []
        self.n_documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.index.append((doc_id, self.n_tokens, len(ids)))
        self.waiting.append(ids.astype(self.id_type))
        self.n_tokens += len(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.id_type)
        full = self.length * BATCH_SEQUENCES
        while len(ids) >= full or last and len(ids):
            part, ids = ids[:full], ids[full:]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.id_type)
            padded[:len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            self.tokens.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)],
                                                    names=["tokens", "mask"]))
        self.waiting, self.n_waiting = [ids], len(ids)
        if self.index:
            self.documents.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*self.index, strict=True)], schema=INDEX_SCHEMA))
            self.n_documents += len(self.index)
            self.index = []

    def close(self) -> None:
        self._flush(last=True)
        for writer in (self.tokens, self.documents):
            writer.close()
        for sink in self.sinks:
            sink.close()


class Shard:
    """Random access to one shard."""

    def __init__(self, stem: str):
        files, at = opened(stem)
        local = isinstance(files, fs.LocalFileSystem)
        self.tokens, self.documents = (
            pa.ipc.open_file(pa.memory_map(f"{at}.{kind}.arrow") if local else files.open_input_file(f"{at}.{kind}.arrow"))
            for kind in ("tokens", "documents"))
        self.length = self.tokens.schema.field("tokens").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ``i`` and its mask; the ids are a view of the file."""
        batch = self.tokens.get_batch(i // BATCH_SEQUENCES)
        row = i % BATCH_SEQUENCES
        ids, mask = (batch.column(name).slice(row, 1).flatten() for name in ("tokens", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def spans(self, ranges: Iterator[tuple[int, int]]) -> Iterator[np.ndarray]:
        """The ids of each (start, length); a range within one record batch is a view of the file."""
        size, at, flat = self.length * BATCH_SEQUENCES, -1, None
        for start, length in ranges:
            parts = []
            while length > 0:
                if start // size != at:
                    at = start // size
                    flat = self.tokens.get_batch(at).column("tokens").flatten().to_numpy()
                parts.append(flat[start % size:start % size + length])
                start, length = start + len(parts[-1]), length - len(parts[-1])
            yield parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint16)])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``doc_id`` and ``text`` and write the shards under ``folder``; return the stored manifest.

    A null or empty text is an end id alone.  Rows of one ``doc_id`` stay
    apart, in the order they were read; null ids come first.  An empty table
    gives an empty manifest.  Other columns are ignored.  ``folder`` must be
    storage that all executors share.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        id_type = np.dtype("<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        end = np.array([END_ID], "<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if shard is None:
                    stem = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
                    shard = _ShardWriter(stem, length, id_type)
                shard.add(doc_id, np.frombuffer(encode.encode(text.as_py()) + end, "<u4"))
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": stem, "n_documents": shard.n_documents, "n_tokens": shard.n_tokens}],
                                             pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.monotonically_increasing_id().alias("read_order"))
               .repartitionByRange("doc_id", "read_order").sortWithinPartitions("doc_id", "read_order").select("doc_id", "text"))
    return stored(ordered.mapInArrow(write, MANIFEST_SCHEMA), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the ids' checksum."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["file"])
                for i in range(shard.documents.num_record_batches):
                    index = shard.documents.get_batch(i)
                    starts, lengths = index.column("start").to_numpy(), index.column("length").to_numpy()
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in shard.spans(zip(starts.tolist(), lengths.tolist(), strict=True))]
                    yield pa.record_batch([index.column("doc_id"), pa.array(starts + row["base"]), index.column("length"), pa.array(sums, pa.int64())], schema=schema)

    # One row per shard: the running total is over files, not documents.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.select("file", before.alias("base"))
    return (shards.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
