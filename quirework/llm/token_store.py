"""On-disk storage for a tokenized corpus, with random access to individual documents.

A store is a folder of seekable Zstandard files with one frame per document, sorted by ascending
``doc_id``. Each frame holds little-endian token ids of two bytes, or four if the vocabulary needs
them. A ``manifest`` Parquet table in the folder lists each file's documents and first token offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quirework import filesystem
from quirework.llm.arrays import slice_by_size, lengths_to_offsets
from quirework.llm.batches import SLICE_BYTES, to_binary_array, prepare_texts
from quirework.llm.seekable import FrameReader, FrameWriter
from quirework.llm.tokenizing import ID_TYPE, Encoder, Vocabulary
from quirework.operators.ranking import with_running_totals
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DOCUMENTS_PER_FILE = 100_000

FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "id_bytes": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which Spark and pyarrow must be able to access on all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        end_id: int,
        tokens_per_file: int = 1 << 26,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id``, and publish the store atomically.

        A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with
        duplicate ids are all stored, ordered by text. Empty input produces an empty store.
        """
        spark = documents.sparkSession
        texts = prepare_texts(documents, col("doc_id").cast("bigint"))
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        with filesystem.publishing(spark, path) as staging_dir:
            write_partition = partial(
                _write_files,
                _to_pyarrow_uri(spark, staging_dir),
                vocabulary,
                end_id,
                tokens_per_file,
            )
            files = materialize(
                sorted_texts.mapInArrow(
                    write_partition, from_arrow_schema(FILE_SCHEMA)
                ),
                "token-files",
            )
            with_offsets = with_running_totals(files, ["file"], end=col("n_tokens"))
            manifest = with_offsets.withColumn(
                "start", col("end") - col("n_tokens")
            ).drop("end")
            manifest.write.parquet(f"{staging_dir}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self, requested_docs: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all or the requested documents.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds binary-encoded
        ``ID_TYPE`` values. Only requested frames are fetched and verified. Unknown ids are skipped.
        """
        files = self.manifest()
        if requested_docs is None:
            requests = files.withColumn("frames", sequence(lit(0), size("doc_ids") - 1))
        else:
            locations = files.select(
                "file", posexplode("doc_ids").alias("frame", "doc_id")
            )
            frames = locations.join(
                requested_docs.select("doc_id"), "doc_id", "semi"
            ).groupBy("file")
            frames = frames.agg(sort_array(collect_list("frame")).alias("frames"))
            requests = files.join(frames, "file")
        # Request rows are small but expensive to process, so use as many partitions as files.
        repartitioned = requests.repartitionByRange(max(files.count(), 1), "file")
        read_partition = partial(_read_files, _to_pyarrow_uri(self.spark, self.path))
        return repartitioned.mapInArrow(
            read_partition, from_arrow_schema(DOCUMENT_SCHEMA)
        )


def _to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a pyarrow filesystem URI."""
    qualified_uri = filesystem.resolve_path(spark, path)[1].toUri().toASCIIString()
    return qualified_uri.replace("s3a://", "s3://", 1)


def _encode_documents(
    encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    storage_dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    for doc_ids, ids, offsets in encoder.encode_batches(batches):
        yield from zip(
            doc_ids.to_pylist(), np.split(ids.astype(storage_dtype), offsets[1:-1])
        )


def _write_files(
    uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token files and yield one manifest row per file.

    File names are unique per task attempt, and only a successful attempt appears in the manifest.
    """
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    task = TaskContext.get()
    encoded_docs = _encode_documents(Encoder(vocabulary, end_id), batches)
    for file_index, first_doc in enumerate(encoded_docs):
        name = f"tokens-{task.partitionId():07d}-{file_index:06d}-{task.taskAttemptId()}.zst"
        doc_ids, n_tokens = [], 0
        with fs.open_output_stream(f"{folder}/{name}", None, SLICE_BYTES) as stream:
            writer = FrameWriter(stream)
            for doc_id, ids in chain([first_doc], encoded_docs):
                writer.append(ids.tobytes())
                doc_ids.append(doc_id)
                n_tokens += len(ids)
                if (
                    n_tokens >= tokens_per_file
                    or len(doc_ids) == MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        yield pa.record_batch(
            [[name], [ids.itemsize], [n_tokens], [doc_ids]], schema=FILE_SCHEMA
        )


def _read_files(
    uri: str, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for request in chain.from_iterable(batch.to_struct_array() for batch in requests):
        id_bytes = request["id_bytes"].as_py()
        frames = request["frames"].values.to_numpy()
        with fs.open_input_file(f"{folder}/{request['file']}") as file:
            reader = FrameReader(file)
            lengths = reader.sizes // id_bytes
            starts = request["start"].as_py() + lengths_to_offsets(lengths)
            for chunk in slice_by_size(reader.sizes[frames], SLICE_BYTES):
                chunk_frames = frames[chunk]
                ids = np.frombuffer(
                    b"".join(reader.read(chunk_frames)), f"<u{id_bytes}"
                ).astype(ID_TYPE)
                columns = [
                    request["doc_ids"].values.take(chunk_frames),
                    starts[chunk_frames],
                    lengths[chunk_frames],
                ]
                columns.append(
                    to_binary_array(ids, lengths_to_offsets(lengths[chunk_frames]))
                )
                yield pa.record_batch(columns, schema=DOCUMENT_SCHEMA)
