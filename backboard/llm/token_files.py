"""Read and write a tokenized corpus as Simple-8b binary files, sorted by ascending ``doc_id``.

The output directory has one file per range partition and a Parquet table, ``index``, listing each
``file`` and its global token offset (``start``). Each file is a sequence of little-endian 64-bit integers:

    words | word offset of each block, plus end offset | token offset of each document, plus end offset |
    doc_ids | counts of words, blocks, documents and leading null doc_ids | MAGIC

Each task attempt writes to a unique file name and the index is committed last, so orphaned files
from a lost executor are never read. Executors access the directory through ``pyarrow.fs``.

Texts are never truncated. Columns other than ``doc_id`` and ``text`` are ignored and can have any name.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard import files
from backboard.llm import simple8b
from backboard.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    row_ranges,
    iter_slices,
)
from backboard.llm.bpe import codec_for
from backboard.llm.frames import sanitized_text
from backboard.llm.shipping import ship_library
from backboard.llm.simple8b import BLOCK_SIZE
from backboard.llm.vocabulary import Vocabulary
from backboard.operators.ordering import sum_before, with_running_aggregates
from backboard.session import stage

MAGIC = b"S8BIDS01"
IDS_PER_READ = 1 << 20
_TRAILER_BYTES = 4 * 8 + len(MAGIC)


def write_token_files(
    documents: DataFrame, output_dir: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory on shared storage.

    Null or empty text encodes to just ``end_id``. Every row is written, sorted by id (nulls first)
    and then by text hash. Empty input writes an empty index. The texts are range-partitioned in a
    single shuffle, and each task streams its partition to one file.
    """
    spark = documents.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.exists(spark, f"{output_dir}/index"):
        raise FileExistsError(f"{output_dir} already holds token files.")
    ship_library(spark)

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            token_ids = codec_for(vocabulary).encode(texts)
            offsets = token_ids.offsets.to_numpy()
            terminated_ids = np.insert(
                token_ids.values.to_numpy().astype(np.int64), offsets[1:], end_id
            )
            yield doc_ids[: len(texts)], np.diff(offsets) + 1, terminated_ids
            doc_ids = doc_ids[len(texts) :]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(encode_batch, batches))
        if first_chunk := next(chunks, None):
            filename = (
                f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
            )
            filesystem, path = _resolve_arrow_path(output_dir)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{filename}") as sink:
                n_tokens = write_file(sink, chain([first_chunk], chunks))
            yield pa.record_batch({"file": [filename], "n_ids": [n_tokens]})

    # The source partition id acts as a salt, so a heavily duplicated row can span several range partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    df = documents.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    df = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    written_files = stage(
        partitioned.mapInArrow(write_partition, "file string, n_ids long")
    )
    index = with_running_aggregates(
        written_files, [], ["file"], start=sum_before(F.col("n_ids"))
    )
    index.withColumn("start", F.zeroifnull("start")).write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a little-endian uint32 buffer ready for training if ``as_bytes`` is set.
    """
    input_dir = files.qualify_path(spark, input_dir)
    ship_library(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_arrow_path(input_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                reader = TokenFile(source)
                for start, end in row_ranges(reader.bounds, IDS_PER_READ):
                    offsets = reader.bounds[start : end + 1]
                    token_ids = _split_by_document(
                        reader.ids(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                        as_bytes,
                    )
                    columns = [
                        reader.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    index = spark.read.schema("file string, start long").parquet(f"{input_dir}/index")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return index.repartitionByRange(max(index.count(), 1), "file").mapInArrow(
        read_files, schema
    )


def write_file(
    sink: pa.NativeFile, chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> int:
    """Write chunks of (doc_ids, lengths, flattened token ids) to ``sink`` and return the number of tokens written."""
    doc_ids, lengths, block_offsets = [], [], []
    buffer, n_words, n_null_ids = np.zeros(0, np.int64), 0, 0

    def write_blocks(token_ids: np.ndarray) -> int:
        words, offsets = simple8b.pack(token_ids)
        sink.write(words.astype("<u8").tobytes())
        block_offsets.append(n_words + offsets)
        return len(words)

    for chunk_doc_ids, chunk_lengths, token_ids in chunks:
        n_null_ids += chunk_doc_ids.null_count
        doc_ids.append(chunk_doc_ids.fill_null(0).to_numpy().copy())
        lengths.append(chunk_lengths)
        buffer = np.concatenate([buffer, token_ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        n_words += write_blocks(full_blocks)
    n_words += write_blocks(buffer)

    block_starts = np.concatenate(block_offsets)
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    counts = [n_words, len(block_starts), len(doc_offsets) - 1, n_null_ids]
    sink.write(
        np.concatenate([block_starts, [n_words], doc_offsets, *doc_ids, counts])
        .astype("<i8")
        .tobytes()
        + MAGIC
    )
    return int(doc_offsets[-1])


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        trailer = source.read_at(_TRAILER_BYTES, max(source.size() - _TRAILER_BYTES, 0))
        if not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file.")
        n_words, n_blocks, n_documents, n_null_ids = np.frombuffer(
            trailer, "<i8", 4
        ).tolist()
        self._source = source
        metadata = self._read(n_words, n_words + n_blocks + 2 * n_documents + 2).astype(
            np.int64
        )
        self._block_offsets, self.bounds, doc_ids = np.split(
            metadata, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        values = simple8b.unpack(
            self._read(self._block_offsets[start_block], self._block_offsets[end_block])
        )
        return values[
            start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
        ].view(np.int64)

    def _read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * (end - start), 8 * start), "<u8")


def _split_by_document(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
    if (token_ids >> 32).any():
        raise ValueError("These ids do not fit 32 bits; read them as arrays.")
    return unflatten_bytes(token_ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _resolve_arrow_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, rest = hadoop_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
