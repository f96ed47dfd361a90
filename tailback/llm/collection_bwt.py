"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Documents are read right to
left, and each round inserts one more suffix per document. The suffix's row is derived from the rank
of its first symbol in the partial BWT, and its longest common prefix (LCP) values from a range
minimum between two occurrences of that symbol, so suffixes are never compared directly. Only a row
index per document stays in memory between rounds; columns and rows are streamed through files.

Multiple collections are processed in the same rounds and stored consecutively in the same files.
Each round opens two files regardless of their number, and loads one collection's rows at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from tailback.llm.batches import offsets_to_group_ids

# Each 32-bit row packs the BWT symbol (high bits) and the LCP with the previous row (low bits).
_LOW_BITS = 20
_LOW_MASK = np.uint32(2**_LOW_BITS - 1)
MAX_ROWS = 2**_LOW_BITS
ALPHABET_SIZE = 2 ** (32 - _LOW_BITS)
# Sentinel that precedes the first symbol of a document. All real symbols are greater.
BOUNDARY_SYMBOL = 0


@dataclass(frozen=True)
class Collection:
    """Concatenated documents, where document ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""

    symbols: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        is_invalid = (self.symbols == BOUNDARY_SYMBOL) | (self.symbols >= ALPHABET_SIZE)
        if len(self.symbols) + len(self.offsets) > MAX_ROWS or is_invalid.any():
            raise ValueError(
                f"a collection holds {MAX_ROWS} symbols from 1 to {ALPHABET_SIZE - 1}"
            )


@dataclass(frozen=True)
class CollectionIndex:
    """Index over the sorted suffixes of all documents, with the empty suffixes first.

    ``bwt`` holds the symbol preceding each suffix, and ``lcp`` the length of its common prefix with
    the previous suffix. Common prefixes never cross document boundaries.
    """

    bwt: np.ndarray
    lcp: np.ndarray

    def suffix_array(self, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's start position by traversing documents backwards via LF mapping."""
        n_docs = len(offsets) - 1
        lf_mapping = np.empty(len(self.bwt), dtype=np.int64)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(len(self.bwt))
        starts = np.empty_like(lf_mapping)
        rows, positions = np.arange(n_docs), offsets[1:]
        while len(rows):
            starts[rows] = positions
            is_active = self.bwt[rows] != BOUNDARY_SYMBOL
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
        return starts


def build_indexes(
    collections: Sequence[Collection], work_dir: str
) -> Iterator[CollectionIndex]:
    """Yield the index of each collection, in input order.

    Temporary files go in a new subdirectory of ``work_dir``, which is deleted when iteration ends.
    """
    fs, parent = FileSystem.from_uri(work_dir)
    path = f"{parent}/{uuid.uuid4().hex}"
    fs.create_dir(path)
    try:
        temp_fs = SubTreeFileSystem(path, fs)
        _write_columns(temp_fs, collections)
        states = [_BuildState(collection) for collection in collections]
        with temp_fs.open_input_stream(_run_rounds(temp_fs, states)) as stream:
            for state in states:
                rows = _read_array(stream, state.n_rows, np.uint32)
                yield CollectionIndex(
                    (rows >> _LOW_BITS).astype(np.uint16), rows & _LOW_MASK
                )
    finally:
        fs.delete_dir(path)


class _BuildState:
    """Per-collection state kept in memory between rounds."""

    def __init__(self, collection: Collection):
        self._documents = len(collection.offsets) - 1
        # For each active document: its last inserted row (ascending) and its index in a column.
        self._newest = np.arange(self._documents)
        self.places = np.argsort(_argsort_by_length_desc(collection))
        self.n_rows = 0

    def advance(self, rows: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return ``rows`` plus each active document's next suffix, starting with the empty one."""
        if not len(column):
            return rows
        if len(rows):
            insert_at, lcp_prev, lcp_next = _extend_suffixes(
                rows, self._newest, self._documents
            )
        else:
            insert_at, (lcp_prev, lcp_next) = self._newest, np.zeros(
                (2, len(column)), dtype=np.uint32
            )
        order = np.argsort(insert_at)
        doc_indices = self.places[order]
        insert_at = insert_at[order]
        symbol_bits = column[doc_indices].astype(np.uint32) << _LOW_BITS
        active = np.flatnonzero(symbol_bits)
        self.places, self._newest = doc_indices[active], insert_at[active]
        self.n_rows += len(column)
        return _insert_rows(
            rows, insert_at, symbol_bits | lcp_prev[order], lcp_next[order]
        )


def _run_rounds(fs: FileSystem, states: list[_BuildState]) -> str:
    """Rewrite the rows file with one more column per round, and return the final file name."""
    rounds = 0
    fs.open_output_stream("rows-0").close()
    with fs.open_input_stream("columns") as columns:
        while any(len(state.places) for state in states):
            with (
                fs.open_input_stream(f"rows-{rounds}") as source,
                fs.open_output_stream(f"rows-{rounds + 1}") as sink,
            ):
                for state in states:
                    rows = _read_array(source, state.n_rows, np.uint32)
                    sink.write(
                        state.advance(
                            rows, _read_array(columns, len(state.places), np.uint16)
                        )
                    )
            fs.delete_file(f"rows-{rounds}")
            rounds += 1
    return f"rows-{rounds}"


def _read_array(stream: pa.NativeFile, count: int, dtype: type) -> np.ndarray:
    return np.frombuffer(
        stream.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
    )


def _write_columns(fs: FileSystem, collections: Sequence[Collection]) -> None:
    with fs.open_output_stream("columns") as stream:
        for round_columns in zip_longest(
            *map(_build_symbol_columns, collections), fillvalue=b""
        ):
            stream.write(b"".join(round_columns))


def _argsort_by_length_desc(collection: Collection) -> np.ndarray:
    return np.argsort(-np.diff(collection.offsets), kind="stable")


def _build_symbol_columns(collection: Collection) -> list[np.ndarray]:
    """Transpose the reversed documents into columns, ending each document with a sentinel."""
    symbols = collection.symbols
    offsets = collection.offsets
    order = _argsort_by_length_desc(collection)
    lengths = np.diff(offsets)
    doc_ids = offsets_to_group_ids(offsets)
    table = np.full(
        (len(lengths), lengths.max(initial=0) + 1), BOUNDARY_SYMBOL, dtype=np.uint16
    )
    table[doc_ids, offsets[1:][doc_ids] - 1 - np.arange(len(symbols))] = symbols
    is_filled = np.arange(table.shape[1])[:, None] <= lengths[order]
    return np.split(table[order].T[is_filled], is_filled.sum(axis=1).cumsum()[:-1])


def _extend_suffixes(
    rows: np.ndarray, last_inserted: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at the ascending indices ``last_inserted`` by their preceding symbol.

    Returns their new row indices, and their LCPs with the previous and the next row.
    """
    order = _argsort_by_symbol(rows)
    ranks = np.empty(len(rows), dtype=np.int32)
    ranks[order] = np.arange(len(rows), dtype=np.int32)
    rank = ranks[last_inserted].astype(np.int64)
    n_finished = n_docs - len(last_inserted)
    lcp = np.append(rows & _LOW_MASK, np.uint32(0))

    def compute_lcp(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # Descending order makes the gaps between query ranges empty, so they cost nothing.
        bounds = np.column_stack([start, end])[::-1].ravel() + 1
        range_min = np.minimum.reduceat(lcp, bounds)[-2::-2]
        return np.where(
            (start < end) & ((rows[start] ^ rows[end]) <= _LOW_MASK), range_min + 1, 0
        )

    previous, following = (order.take(rank + step, mode="clip") for step in (-1, 1))
    return (
        n_docs + rank - n_finished,
        compute_lcp(previous, last_inserted),
        compute_lcp(last_inserted, following),
    )


def _argsort_by_symbol(rows: np.ndarray) -> np.ndarray:
    """Return the row indices, stably sorted by symbol."""
    # A stable sort of bytes takes one counting pass, so sort the few larger symbols separately.
    byte_keys = (rows >> _LOW_BITS).astype(np.uint8)
    overflow = np.flatnonzero(rows >= 255 << _LOW_BITS)
    byte_keys[overflow] = 255
    order = np.argsort(byte_keys, kind="stable")
    order[len(rows) - len(overflow) :] = overflow[
        np.argsort(rows[overflow] >> _LOW_BITS, kind="stable")
    ]
    return order


def _insert_rows(
    rows: np.ndarray, insert_at: np.ndarray, new_rows: np.ndarray, lcp_next: np.ndarray
) -> np.ndarray:
    """Insert ``new_rows`` at output indices ``insert_at`` and update each following row's LCP."""
    merged = np.empty(len(rows) + len(insert_at) + 1, dtype=np.uint32)
    is_existing = np.ones(len(merged), dtype=bool)
    is_existing[insert_at] = is_existing[-1] = False
    merged[is_existing] = rows
    merged[insert_at] = new_rows
    merged[insert_at + 1] = (merged[insert_at + 1] & ~_LOW_MASK) | lcp_next
    return merged[:-1]
