"""Token ids of whole document tables, stored in coded chunks and read back.

Documents are ordered by id over all partitions, and each partition writes
chunks of whole documents.  A chunk is one row: the ids of all its
documents in the block format of ``id_coder``, with an index of document ids
and lengths.  Spark's own writer commits the rows, so a lost executor or a
repeated task leaves no partial or doubled output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.bpe import as_bytes, tokenizer
from flightstats.llm.id_coder import decode_ids, encode_ids
from flightstats.llm.text import load_documents, tokenizer_file
from flightstats.session import fresh_work_dir

CHUNK_IDS = 4_000_000
CHUNKS = "part int, chunk int, doc_ids array<long>, lengths array<int>, n_ids long, content binary"


def write_token_chunks(docs: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Encode ``doc_id, text`` rows and store them at ``path`` in ascending order of id.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Rows without an id come first; repeated rows are all kept.
    """
    file, end = tokenizer_file(tokenizer_path), as_bytes([end_id])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys, coded, size = [], [], 0

        def chunk():
            content = encode_ids(np.frombuffer(b"".join(coded), "<u4"))
            columns = [[part], [number], [keys], [[len(c) // 4 for c in coded]], [size], [content]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["part", "chunk", "doc_ids", "lengths", "n_ids", "content"])

        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer(file).encode(text.as_py()) + end
                keys.append(key)
                coded.append(ids)
                size += len(ids) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    keys, coded, size, number = [], [], 0, number + 1
        if keys:
            yield chunk()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.parquet(path)


def read_token_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (binary)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                ids = decode_ids(chunk["content"])
                ends = np.cumsum(chunk["lengths"])
                starts = ends - chunk["lengths"]
                for at in range(0, len(ends), 500):
                    some = slice(at, at + 500)
                    values = [ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(chunk["doc_ids"][some], pa.int64()), pa.array(starts[some] + chunk["before"], pa.int64()),
                         pa.array(values, pa.binary())], ["doc_id", "start", "token_ids"])

    stored = spark.read.schema(CHUNKS).parquet(path)
    # One small row per four million ids: the running sum over them fits one task.
    earlier = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "chunk", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return stored.drop("n_ids").join(starts, ["part", "chunk"]).mapInArrow(
        documents, "doc_id long, start long, token_ids binary")


def stored_document_index(spark: SparkSession, source: str, tokenizer_path: str | None = None) -> DataFrame:
    """Store all documents as token ids, read them back, and report each one's place and checksum."""
    path = fresh_work_dir(spark, "token-ids")
    write_token_chunks(load_documents(spark, source), path, end_id=2, tokenizer_path=tokenizer_path)
    return read_token_chunks(spark, path).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
