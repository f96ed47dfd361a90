"""Pack documents into fixed-length token sequences with little padding.

Texts are tokenized once and split into chunks, each stored with its index among the chunks of the
same length in its partition. Only the length histogram is collected to the driver. The packing plan
maps index ranges to sequences, so even a heavily skewed length is never shuffled to a single task.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from tailback.llm.batches import Texts, counts_to_offsets, concat_ranges, split_batches
from tailback.llm.packing_plan import MAX_WINDOW, Strategy, plan_packing
from tailback.llm.tasks import Batches, map_batches
from tailback.llm.tokenizing import TOKENIZER_BATCH_BYTES, broadcast_file, encoder_for
from tailback.scaling.lineage import ScratchTables
from tailback.scaling.lookup import join_dimension

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, number_in_part long"
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024
) -> DataFrame:
    """Split documents into chunks and assign each chunk a sequence and an offset.

    ``end_id`` is appended to each document's token IDs, so a null or empty text yields one token.
    Documents are split only at multiples of ``window``. Each chunk has ``doc_id``, its ``start`` in
    the document, ``length``, ``ids`` (little-endian uint32), ``doc_tokens``, a zero-based
    ``sequence_id`` and an ``offset`` in that sequence, where chunks are contiguous from 0.
    Duplicate rows are all packed. Placement of equal-length chunks depends on input partitioning.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must hold between 1 and {MAX_WINDOW} tokens")
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "packing")
    chunk_fn = partial(
        _tokenize_and_chunk, broadcast_file(spark, tokenizer_path), end_id, window
    )
    chunks = map_batches(
        docs.select(col("doc_id").cast("long"), "text"), chunk_fn, _CHUNK_SCHEMA
    )
    chunks = scratch.save(chunks.withColumn("part", spark_partition_id()))

    # Each length has at most one row per partition here, regardless of its chunk count.
    counts = chunks.groupBy("length", "part").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    counts = scratch.save(counts.withColumn("earlier", preceding_count))
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements = _build_placement_table(spark, plan_packing(histogram))

    chunk_index = col("earlier") + col("number_in_part")
    rank = chunk_index - col("first_number")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function("div", rank, per_sequence)
    offset = col("first_offset") + rank % per_sequence * col("length")
    return (
        join_dimension(chunks, counts, ["length", "part"])
        .join(broadcast(placements), "length")
        .where((rank >= 0) & (chunk_index < col("end_number")))
        .select(
            *("doc_id", "start", "length", "ids", "doc_tokens"),
            sequence_id.alias("sequence_id"),
            offset.alias("offset"),
        )
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    pad_hex = lit(pad_id.to_bytes(4, "little").hex())
    padding = unhex(repeat(pad_hex, (window - F.sum("length")).cast("int")))
    token_ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return chunks.groupBy("sequence_id").agg(
        concat(token_ids, padding).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
    )


def _tokenize_and_chunk(
    tokenizer: Broadcast, end_id: int, window: int, batches: Batches
) -> Batches:
    running_counts = np.zeros(window + 1, dtype=np.int64)
    for batch, texts in split_batches(batches, TOKENIZER_BATCH_BYTES):
        ids, offsets = encoder_for(tokenizer.value).encode(texts, end_id)
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(texts)), n_chunks)
        starts = window * concat_ranges(0, n_chunks)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        batch_counts = np.bincount(lengths, minlength=window + 1)
        chunk_indices = np.empty_like(lengths)
        chunk_indices[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, batch_counts
        )
        running_counts += batch_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": Texts(
                    ids.view(np.uint8), 4 * counts_to_offsets(lengths)
                ).to_arrow(),
                "number_in_part": chunk_indices,
            }
        )


def _build_placement_table(spark: SparkSession, plan: Counter[Strategy]) -> DataFrame:
    """Convert the plan to a table of chunk index ranges, with a few rows per possible length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for strategy, repeats in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(strategy).items():
            first_index = assigned_counts[length]
            assigned_counts[length] += repeats * per_sequence
            rows.append(
                (
                    length,
                    first_index,
                    assigned_counts[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += repeats
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_PLACEMENT_COLUMNS))
