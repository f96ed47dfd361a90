"""Word-level detection of passages shared between documents.

Fifty words often fall below the byte threshold of ``repeated_spans``, and a quotation may have
different line breaks from its source. Word windows handle both cases, and few need to be shuffled:

1. A window's anchor is the minimum hash of its shorter word n-grams. Consecutive windows with the
   same anchor form a chunk, and a chunk with a unique anchor contains no shared passage.
2. Identical chunks are deduplicated. Their windows are grouped to find those in multiple documents.
3. The matches are joined back to every copy of each chunk and merged into spans.

Words, windows, chunks and documents are identified by 64-bit hashes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from tailback.llm.batches import (
    Texts,
    list_array,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from tailback.llm.columns import ROW_KEY_TYPE, row_key
from tailback.llm.repeated_spans import compute_covered_spans
from tailback.llm.tasks import (
    Batches,
    StepMaterializer,
    map_batches,
    with_computed_columns,
)
from tailback.scaling.lookup import join_dimension

_CHUNK_SCHEMA = f"key {ROW_KEY_TYPE}, start int, anchor long, digest long, windows int, is_first boolean"
_CHUNK_KEY = ["anchor", "digest"]
_WINDOW_KEY = ["anchor", "hash"]


def find_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return the shared ``passages`` of each document that has any, with its ``row_key`` as ``key``.

    Passages are maximal ``[start, end)`` word spans. A word is in a passage if it is covered by a
    sequence of ``min_words`` words that also occurs in another row, ignoring whitespace differences.
    Duplicate rows match each other and have the same key; repeats within one text do not count.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    steps = StepMaterializer(docs.sparkSession, "passages")
    texts = docs.select(row_key().alias("key"), "text")

    chunks = steps.save(
        map_batches(texts, partial(_split_into_chunks, min_words), _CHUNK_SCHEMA),
        role="pieces",
    )
    repeated_anchors = (
        chunks.where("is_first").groupBy("anchor").count().where(col("count") > 1)
    )
    repeated_anchors = steps.save(repeated_anchors.select("anchor"))
    candidates = steps.save(
        join_dimension(chunks, repeated_anchors, ["anchor"]), role="pieces"
    )
    chunks_by_doc = steps.save(_deduplicate_chunks(candidates), role="distinct")
    distinct_chunks = _with_window_hashes(
        join_dimension(texts, chunks_by_doc, ["key"]), min_words
    )
    matches = _find_shared_windows(steps.save(distinct_chunks, role="distinct"))
    spans = compute_covered_spans(
        candidates, steps.save(matches, role="distinct"), min_words
    )
    return steps.save(spans.toDF("key", "passages"), role="pieces")


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks and group each under one representative document that contains it."""
    distinct_chunks = chunks.groupBy(*_CHUNK_KEY, "windows").agg(
        (count_if("is_first") > 1).alias("is_shared"),
        F.min(struct("key", "start")).alias("sample"),
    )
    chunk = struct(*_CHUNK_KEY, "windows", "is_shared", "sample.start")
    return distinct_chunks.groupBy("sample.key").agg(
        collect_list(chunk).alias("pieces")
    )


def _with_window_hashes(chunks_by_doc: DataFrame, length: int) -> DataFrame:
    """Return one row per chunk, with its hashed document key as ``holder`` and window ``hashes``."""

    def add_hashes(chunk: Column) -> Column:
        return chunk.withField(
            "hashes", F.slice("of_text", chunk.start + 1, chunk.windows)
        )

    hashed_docs = with_computed_columns(
        chunks_by_doc, partial(_hash_windows, length), "of_text array<long>"
    )
    chunks = inline(transform("pieces", add_hashes))
    return hashed_docs.select(xxhash64("key").alias("holder"), chunks).drop("start")


def _find_shared_windows(chunks: DataFrame) -> DataFrame:
    """Return each chunk's first and last shared window, if any; they cover all windows between."""
    unresolved_anchors = chunks.where("NOT is_shared").select("anchor").distinct()
    candidates = join_dimension(chunks, unresolved_anchors, ["anchor"])
    windows = candidates.select("*", posexplode("hashes").alias("place", "hash"))
    in_multiple_docs = F.max("is_shared") | (F.min("holder") != F.max("holder"))
    shared_windows = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(in_multiple_docs.alias("in_two"))
        .where("in_two")
    )
    partial_matches = (
        windows.where("NOT is_shared")
        .join(shared_windows.hint("merge"), _WINDOW_KEY)
        .groupBy(*_CHUNK_KEY)
    )
    full_matches = (
        chunks.where("is_shared")
        .select(*_CHUNK_KEY, lit(0), col("windows") - 1)
        .distinct()
    )
    return partial_matches.agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    ).union(full_matches)


def _split_into_chunks(length: int, batches: Batches) -> Batches:
    """Yield chunks of at most ``length`` windows. ``is_first`` marks the first copy in each text."""
    half_length = (length + 1) // 2
    for batch, texts in split_batches(batches):
        word_hashes, starts, offsets = _hash_words_and_index_windows(texts, length)
        ngram_hashes = _sliding_window_reduce(word_hashes, half_length, _combine_hashes)
        anchors = _sliding_window_reduce(
            ngram_hashes, length - half_length + 1, np.minimum
        )[starts]
        text_ids = offsets_to_group_ids(offsets)
        positions = (
            concat_ranges(
                0, np.diff(find_run_starts(text_ids, anchors), append=len(starts))
            )
            % length
        )
        chunk_starts = np.flatnonzero(positions == 0)
        window_hashes = _combine_hashes(
            ngram_hashes[starts], ngram_hashes[starts + length - half_length]
        )
        text_ids = text_ids[chunk_starts]
        digests = np.add.reduceat(
            mix64(window_hashes + positions.view(np.uint64)), chunk_starts
        )
        is_first = np.zeros(len(chunk_starts), dtype=bool)
        is_first[
            np.unique(
                _combine_hashes(text_ids.view(np.uint64), digests), return_index=True
            )[1]
        ] = True
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_ids),
                "start": (chunk_starts - offsets[text_ids]).astype(np.int32),
                "anchor": anchors[chunk_starts].view(np.int64),
                "digest": digests.view(np.int64),
                "windows": np.diff(chunk_starts, append=len(starts)).astype(np.int32),
                "is_first": is_first,
            }
        )


def _hash_windows(length: int, strings: pa.Array) -> list[pa.Array]:
    word_hashes, starts, offsets = _hash_words_and_index_windows(
        Texts.from_arrow(strings), length
    )
    return [
        list_array(
            offsets,
            _sliding_window_reduce(word_hashes, length, _combine_hashes)[starts].view(
                np.int64
            ),
        )
    ]


def _hash_words_and_index_windows(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, each window's first word index and the per-text window offsets."""
    words = texts.words()
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    return (
        words.hashes(texts.data),
        concat_ranges(words.offsets[:-1], counts),
        counts_to_offsets(counts),
    )


def _sliding_window_reduce(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each window of ``length`` values by combining two possibly overlapping subwindows."""
    window_size = 1
    while (shift := min(window_size, length - window_size)) > 0:
        values = combine(values[:-shift], values[shift:])
        window_size += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right
