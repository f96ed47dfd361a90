"""Read and write token ids as Simple-8b binary files, sorted by ascending ``doc_id``.

A dataset is a directory of ``.s8b`` files and an ``index`` table. Each file is a sequence of
independently decodable frames, each holding whole documents totalling about a million token ids.
All numbers are little-endian:

    magic            8 bytes
    sizes            u64 x 9, the number of elements in each of the following arrays
    words            u64, Simple-8b words
    doc_ids          i64 per document
    doc_ends         u32 per document, the end offset of its token ids
    table, id_offsets, word_offsets, escape_offsets, escapes
                     u32, as in ``simple8b.EncodedIds``
    has_id           u8 per document, 0 where ``doc_id`` is null
    zero padding to a multiple of 8 bytes

File names include the task attempt id, and Spark commits the index, which lists the valid files.
Orphaned files from a lost executor are therefore never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tailback.llm import simple8b
from tailback.llm.batches import Texts, split_batches
from tailback.llm.tasks import Batches, map_batches
from tailback.llm.tokenizing import TOKENIZER_BATCH_BYTES, broadcast_file, encoder_for
from tailback.sources.folders import Location

FRAMES_PER_FILE = 128

_MAGIC = b"S8BTOK01"
_ARRAY_DTYPES = {
    "words": "<u8",
    "doc_ids": "<i8",
    "doc_ends": "<u4",
    "table": "<u4",
    "id_offsets": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escapes": "<u4",
    "has_id": "?",
}
_INDEX_SCHEMA = (
    "file string, part long, start_in_part long, n_tokens long, n_bytes long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frames_per_file: int = FRAMES_PER_FILE,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, and ties are
    broken by text hash. ``path`` must be accessible to executors through an Arrow filesystem.
    """
    spark = docs.sparkSession
    output_dir = Location(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    texts = docs.select(col("doc_id").cast("long"), "text")
    # The hash spreads documents that share a doc_id across partitions to limit skew.
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokenizer = broadcast_file(spark, tokenizer_path)
    write_partition = partial(
        _write_partition, output_dir.uri, tokenizer, end_id, frames_per_file
    )
    map_batches(sorted_texts, write_partition, _INDEX_SCHEMA).write.parquet(
        (output_dir / "index").path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` is binary: little-endian uint32 values.
    """
    input_dir = Location(spark, path)
    index = spark.read.schema(_INDEX_SCHEMA).parquet((input_dir / "index").path)
    # One row per write task, regardless of data volume.
    partition_sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_offsets = broadcast(
        partition_sizes.select("part", partition_start.alias("part_start"))
    )
    file_start = (col("part_start") + col("start_in_part")).alias("start")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        index.join(partition_offsets, "part")
        .select("file", file_start)
        .repartition(n_partitions)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(files, partial(_read_files, input_dir.uri), schema)


@dataclass(frozen=True)
class Frame:
    """A batch of whole documents: document ids, token end offsets and encoded tokens."""

    doc_ids: pa.Array
    doc_ends: np.ndarray
    tokens: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        fields = vars(self.tokens) | {
            "doc_ids": self.doc_ids.fill_null(0),
            "doc_ends": self.doc_ends,
            "has_id": self.doc_ids.is_valid(),
        }
        arrays = [
            np.asarray(fields[name]).astype(dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        ]
        sizes = np.array([len(array) for array in arrays], dtype="<u8")
        content = b"".join([_MAGIC, sizes, *arrays])
        return content + bytes(-len(content) % 8)


def read_frames(stream: pa.NativeFile) -> Iterator[Frame]:
    """Yield frames one at a time from an open token file."""

    def read_array(size: int, dtype: str) -> np.ndarray:
        return np.frombuffer(stream.read(size * np.dtype(dtype).itemsize), dtype, size)

    while magic := stream.read(len(_MAGIC)):
        if magic != _MAGIC:
            raise ValueError("not a Simple-8b token file")
        sizes = read_array(len(_ARRAY_DTYPES), "<u8").tolist()
        fields = {
            name: read_array(size, dtype)
            for size, (name, dtype) in zip(sizes, _ARRAY_DTYPES.items())
        }
        stream.read(-sum(array.nbytes for array in fields.values()) % 8)
        doc_ids = pa.array(fields.pop("doc_ids"), mask=~fields.pop("has_id"))
        yield Frame(doc_ids, fields.pop("doc_ends"), simple8b.EncodedIds(**fields))


def _encode_frames(definition: bytes, end_id: int, batches: Batches) -> Iterator[Frame]:
    for batch, texts in split_batches(batches, TOKENIZER_BATCH_BYTES):
        ids, offsets = encoder_for(definition).encode(texts, end_id)
        yield Frame(batch["doc_id"], offsets[1:], simple8b.encode(ids))


def _write_partition(
    uri: str, tokenizer: Broadcast, end_id: int, frames_per_file: int, batches: Batches
) -> Batches:
    """Write one range partition of documents and yield an index row for each file."""
    filesystem, output_dir = FileSystem.from_uri(uri)
    task = TaskContext.get()
    frames = _encode_frames(tokenizer.value, end_id, batches)
    tokens_written = 0
    for file_index, first_frame in enumerate(frames):
        filename = (
            f"part-{task.partitionId():06d}-{file_index:04d}-{task.taskAttemptId()}.s8b"
        )
        entry = {
            "file": filename,
            "part": task.partitionId(),
            "start_in_part": tokens_written,
        }
        n_tokens = n_bytes = 0
        with filesystem.open_output_stream(f"{output_dir}/{filename}") as stream:
            for frame in chain([first_frame], islice(frames, frames_per_file - 1)):
                n_tokens += len(frame.tokens)
                n_bytes += stream.write(frame.to_bytes())
        tokens_written += n_tokens
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_tokens": n_tokens, "n_bytes": n_bytes}]
        )


def _read_files(uri: str, batches: Batches) -> Batches:
    filesystem, input_dir = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with filesystem.open_input_stream(f"{input_dir}/{entry['file']}") as stream:
            for frame in read_frames(stream):
                offsets = np.insert(frame.doc_ends.astype(np.int64), 0, 0)
                ids = Texts(
                    frame.tokens.decode().view(np.uint8), 4 * offsets
                ).to_arrow()
                columns = [frame.doc_ids, start + offsets[:-1], np.diff(offsets), ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                start += len(frame.tokens)
