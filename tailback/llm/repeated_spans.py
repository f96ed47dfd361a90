"""Exact substring deduplication: find and remove long byte strings that repeat in a corpus.

A suffix array of the whole corpus would not fit on one machine, so it is built in independent parts:

1. Texts are split into chunks such that identical windows fall in chunks with the same anchor. A
   chunk with a unique anchor contains no repeat. Identical chunks are deduplicated and counted.
2. Chunks are partitioned by anchor into bounded-size collections, with each anchor encoded as one
   symbol. ``collection_bwt`` builds their BWT and LCP arrays column by column. A window is repeated
   if its run of suffixes with a long enough common prefix has two or more occurrences.
3. The matches are joined back to every copy of each chunk and merged into spans.

A skewed anchor, with more chunks than fit in a collection, is exploded into individual windows,
which are counted. Anchors and chunks are identified by 64-bit hashes; a false positive requires two
simultaneous collisions, or one collision with identical surrounding bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tailback.functions.once import bind_once
from tailback.llm.batches import Texts, offsets_to_group_ids, split_batches
from tailback.llm.collection_bwt import Collection, CollectionIndex, build_indexes
from tailback.llm.columns import ROW_KEY_TYPE, row_as_struct, row_key, text_or_empty
from tailback.llm.tasks import Batches, StepMaterializer, map_batches
from tailback.llm.window_pieces import WindowShape, hash_byte_ranges
from tailback.scaling.lookup import join_dimension
from tailback.sources.folders import Location, new_work_dir

CHUNKS_PER_COLLECTION = 1024

_CHUNK_SCHEMA = (
    f"key {ROW_KEY_TYPE}, start int, anchor long, digest long, lead int, windows int"
)
_CHUNK_KEY = ["anchor", "digest"]
_MATCH_SCHEMA = "anchor long, digest long, first int, last int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Symbols 1 to 256 are reserved for byte values.
_FIRST_ANCHOR_SYMBOL = 257
# Opening a file on shared storage is slow, so this many collections are built in the same files.
_COLLECTIONS_PER_BATCH = 32


def with_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    chunks_per_collection: int = CHUNKS_PER_COLLECTION,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``repeats``: the maximal ``[start, end)`` spans of UTF-8 bytes to remove.

    A byte is in a span if it is covered by a substring of ``min_bytes`` bytes that also occurs at
    another position, in any document. All occurrences are marked, so duplicate rows match each
    other. Null, empty and shorter texts have no spans. Executors access intermediate index files
    through Arrow file systems under ``work_dir``, which defaults to a path in the shared directory.
    """
    spark = docs.sparkSession
    shape = WindowShape(min_bytes)
    steps = StepMaterializer(spark, "repeats")
    texts = docs.select(row_key().alias("key"), "text")

    chunks = steps.save(
        map_batches(texts, partial(_split_into_chunks, shape), _CHUNK_SCHEMA),
        role="pieces",
    )
    repeated_anchors = steps.save(
        chunks.groupBy("anchor").count().where(col("count") > 1)
    )
    skew_flags = repeated_anchors.select(
        "anchor", (col("count") > chunks_per_collection).alias("is_crowded")
    )
    candidates = steps.save(
        join_dimension(chunks, skew_flags, ["anchor"]), role="pieces"
    )
    distinct_chunks = steps.save(
        _distinct_chunks_with_context(candidates, texts, shape), role="distinct"
    )

    work_uri = Location(spark, work_dir or new_work_dir(spark, "transforms")).uri
    partitioned_chunks = (
        distinct_chunks.where("NOT is_crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_repeats = partial(
        _find_repeats_by_collection, shape, chunks_per_collection, work_uri
    )
    skewed_matches = _find_repeats_for_skewed_anchors(
        distinct_chunks.where("is_crowded"), shape
    )
    # Each copy of a duplicate row emits the same chunks and matches, so deduplicate the result.
    matches = (
        map_batches(partitioned_chunks, find_repeats, _MATCH_SCHEMA)
        .union(skewed_matches)
        .distinct()
    )
    matches = steps.save(matches, role="distinct")

    merged_spans = steps.save(
        compute_covered_spans(candidates, matches, min_bytes).toDF("key", "repeats")
    )
    keyed_docs = docs.select(row_as_struct(docs, ["repeats"]), row_key().alias("key"))
    repeats = coalesce("repeats", array().cast(_SPANS_TYPE)).alias("repeats")
    return join_dimension(keyed_docs, merged_spans, ["key"], how="left").select(
        "row.*", repeats
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove the spans found by ``with_repeats``, or only those whose text satisfies ``only_if``.

    Partially covered characters are preserved, so texts remain valid UTF-8. A text without spans,
    including a null one, is unchanged; a fully repeated text becomes empty.
    """
    annotated_docs = with_repeats(
        docs.select("doc_id", "text", row_as_struct(docs)), min_bytes
    )

    def remove_spans(text_bytes: Column) -> Column:
        def should_remove(span: Column) -> Column:
            return only_if(
                text_bytes.substr(span.start + 1, span.end - span.start).cast("string")
            )

        spans = transform(
            "repeats", lambda span: _align_to_char_boundaries(text_bytes, span)
        )
        return _concat_gaps(
            text_bytes, F.filter(spans, should_remove) if only_if else spans
        )

    cleaned_text = when(
        col("text").isNotNull(), bind_once(col("text").cast("binary"), remove_spans)
    )
    return annotated_docs.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` not covered by any span, as one binary value."""
    return bind_once(
        text.cast("binary"), lambda text_bytes: _concat_gaps(text_bytes, spans)
    ).cast("binary")


def compute_covered_spans(
    chunks: DataFrame, matches: DataFrame, window_length: int
) -> DataFrame:
    """Return, per ``key``, the ``spans`` covered by windows ``first`` to ``last`` of its chunks."""
    start = col("start")
    span = struct(start + col("first"), start + col("last") + window_length)
    spans = sort_array(collect_set(span)).cast(_SPANS_TYPE).alias("spans")
    spans_by_doc = chunks.join(matches, _CHUNK_KEY).groupBy("key").agg(spans)
    return spans_by_doc.select("key", _merge_spans(col("spans")).alias("spans"))


def _concat_gaps(text_bytes: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text_bytes))
    gaps = zip_with(
        starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
    )
    return concat_ws("", gaps.cast("array<string>"))


def _align_to_char_boundaries(text_bytes: Column, span: Column) -> Column:
    def align_offset(offset: Column, direction: int) -> Column:
        def step(position: Column, _: Column) -> Column:
            is_continuation = text_bytes.substr(position + 1, lit(1)).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return position + direction * is_continuation.cast("int")

        # A UTF-8 character has at most three continuation bytes.
        return aggregate(lit([1, 2, 3]), offset, step)

    start = align_offset(span["start"], 1)
    end = align_offset(span["end"], -1)
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Ends increase with starts, as chunks share no window."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return arrays_zip(first_spans["start"], last_spans["end"]).cast(_SPANS_TYPE)


def _split_into_chunks(shape: WindowShape, batches: Batches) -> Batches:
    for batch, texts in split_batches(batches):
        chunks = shape.cut(texts)
        yield pa.record_batch(
            {
                "key": batch["key"].take(chunks.text),
                "start": (chunks.start - texts.offsets[chunks.text]).astype(np.int32),
                "anchor": hash_byte_ranges(
                    texts.data, chunks.start + chunks.lead, shape.anchor_bytes
                ),
                "digest": hash_byte_ranges(
                    texts.data, chunks.start, shape.length + chunks.windows - 1
                ),
                "lead": chunks.lead.astype(np.int32),
                "windows": chunks.windows.astype(np.int32),
            }
        )


def _distinct_chunks_with_context(
    chunks: DataFrame, texts: DataFrame, shape: WindowShape
) -> DataFrame:
    """Return each distinct chunk with its count of ``copies`` and the bytes around its anchor."""
    group_cols = [*_CHUNK_KEY, "lead", "windows", "is_crowded"]
    distinct_chunks = chunks.groupBy(*group_cols).agg(
        count("*").alias("copies"), F.min(struct("key", "start")).alias("sample")
    )
    chunks_by_doc = distinct_chunks.groupBy("sample.key").agg(
        collect_list(struct(*group_cols, "copies", "sample.start")).alias("pieces")
    )

    def with_context(text_bytes: Column) -> Column:
        def add_chunk_context(chunk: Column) -> Column:
            right_length = shape.most_windows + chunk.windows - chunk.lead - 2
            left = text_bytes.substr(chunk.start + 1, chunk.lead)
            right = text_bytes.substr(
                chunk.start + chunk.lead + shape.anchor_bytes + 1, right_length
            )
            return chunk.withField("flanks", concat(left, right))

        return transform("pieces", add_chunk_context)

    chunks_with_context = bind_once(text_or_empty().cast("binary"), with_context)
    return (
        texts.join(chunks_by_doc, "key")
        .select(inline(chunks_with_context))
        .drop("start")
    )


def _find_repeats_by_collection(
    shape: WindowShape, size: int, work_dir: str, batches: Batches
) -> Batches:
    for chunk_batches in batched(
        _batch_by_anchor(batches, size), _COLLECTIONS_PER_BATCH
    ):
        collections = [_encode_as_collection(chunks) for chunks in chunk_batches]
        indexes = build_indexes(collections, work_dir)
        for index, chunks, collection in zip(
            indexes, chunk_batches, collections, strict=True
        ):
            yield _find_repeated_windows(shape, chunks, collection.offsets, index)


def _encode_as_collection(chunks: pa.RecordBatch) -> Collection:
    """Encode each chunk as its left context bytes, one anchor symbol and its right context bytes."""
    contexts = Texts.from_arrow(chunks["flanks"])
    _, anchor_ids = np.unique(chunks["anchor"], return_inverse=True)
    anchor_positions = contexts.offsets[:-1] + chunks["lead"].to_numpy()
    symbols = contexts.data.astype(np.uint16) + 1
    symbols = np.insert(symbols, anchor_positions, _FIRST_ANCHOR_SYMBOL + anchor_ids)
    return Collection(symbols, contexts.offsets + np.arange(len(contexts) + 1))


def _find_repeated_windows(
    shape: WindowShape,
    chunks: pa.RecordBatch,
    offsets: np.ndarray,
    index: CollectionIndex,
) -> pa.RecordBatch:
    """Return each chunk's first and last repeated window, if any; they cover all windows between."""
    suffixes = index.suffix_array(offsets)[len(chunks) :]
    lcp = index.lcp[len(chunks) :]
    chunk_ids = offsets_to_group_ids(offsets)
    # With its anchor encoded as one symbol, a window is ``most_windows`` symbols long.
    run_ids = np.cumsum(lcp < shape.most_windows)
    occurrences = np.bincount(run_ids, chunks["copies"].to_numpy()[chunk_ids[suffixes]])
    starts = np.sort(suffixes[occurrences[run_ids] > 1])
    starts = starts[starts + shape.most_windows <= offsets[1:][chunk_ids[starts]]]

    matched_ids, first_indices, counts = np.unique(
        chunk_ids[starts], return_index=True, return_counts=True
    )
    return pa.record_batch(
        {
            **{name: chunks[name].take(matched_ids) for name in _CHUNK_KEY},
            "first": (starts[first_indices] - offsets[matched_ids]).astype(np.int32),
            "last": (starts[first_indices + counts - 1] - offsets[matched_ids]).astype(
                np.int32
            ),
        }
    )


def _batch_by_anchor(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows into batches of ``size``, extended so that no anchor is split."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            anchors = buffer["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[size - 1], side="right"))
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _find_repeats_for_skewed_anchors(
    chunks: DataFrame, shape: WindowShape
) -> DataFrame:
    """Find repeated window ranges for skewed anchors, with no group larger than one chunk."""
    window = col("window")
    windows = sequence(lit(0), col("windows") - 1)
    window_context = col("flanks").substr(window + 1, lit(shape.most_windows - 1))
    unique_windows = (
        chunks.withColumn("window", explode(windows))
        .groupBy("anchor", col("lead") - window, window_context)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("digest").alias("digest"),
            F.min(window).alias("window"),
        )
        .where(col("copies") == 1)
        .groupBy(*_CHUNK_KEY)
        .agg(collect_list(window).alias("unique"))
    )
    repeated_windows = array_except(windows, coalesce("unique", array()))
    bounds = array_min(repeated_windows).alias("first"), array_max(
        repeated_windows
    ).alias("last")
    return (
        chunks.join(unique_windows, _CHUNK_KEY, "left")
        .select(*_CHUNK_KEY, *bounds)
        .dropna()
    )
