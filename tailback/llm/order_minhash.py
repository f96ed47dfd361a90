"""Order MinHash: locality-sensitive fingerprints for edit distance (Marcais et al., 2019).

Each k-mer is tagged with its occurrence number, so that repeats count. For each random permutation,
the smallest few k-mers are selected, sorted by text position and hashed as one tuple. Two texts
match on a tuple only if they share those k-mers in the same order, which plain MinHash ignores.

The permutations are rotations of a single hash ring. Each is individually uniform, and they all
share one sort. The implementation uses only built-in array functions per row, with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from tailback.llm.columns import (
    count_below,
    expand_struct_once,
    row_as_struct,
    text_or_empty,
    words_of,
)

# Pack a k-mer's hash (high bits) and position (low bits) into a long, so arrays sort numerically.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1
_TUPLE_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters: ``tuples`` hashes of ``tuple_size`` word or character k-mers each."""

    k: int = 3
    tuple_size: int = 2
    tuples: int = 64
    symbols_of: Callable[[Column], Column] = words_of

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be positive")


def with_fingerprint(
    docs: DataFrame,
    config: OrderMinHash = OrderMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of a text column, encoded as eight hex digits per tuple.

    Identical texts have identical fingerprints. The leading k-mers are shorter than ``k``, so one
    symbol is enough. Null, empty and blank texts have no k-mers and share the same fingerprint.
    """
    symbols = config.symbols_of(text_or_empty(text_col))
    fingerprint = _tuple_hashes(col("ring"), config).alias("fingerprint")
    return (
        docs.select(row_as_struct(docs, [output_col]), symbols.alias("symbols"))
        .select("row", _sorted_kmers(col("symbols"), config.k).alias("kmers"))
        .select("row", _build_hash_ring(col("kmers")).alias("ring"))
        .select("row", expand_struct_once(struct(fingerprint)))
        .select("row.*", col("fingerprint").alias(output_col))
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching tuples in two fingerprints with the same config."""
    tuples = [
        regexp_extract_all(side, lit("." * _TUPLE_DIGITS), 0) for side in (left, right)
    ]
    matches = F.filter(
        zip_with(*tuples, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) * _TUPLE_DIGITS / octet_length(left)


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _sorted_kmers(symbols: Column, k: int) -> Column:
    """Return the k-mers ending at each symbol, sorted by hash and then by text position."""

    def encode_kmer(last_symbol: Column, position: Column) -> Column:
        preceding = (get(symbols, position - offset) for offset in range(k - 1, 0, -1))
        return _kmer_hash(xxhash64(*preceding, last_symbol)).bitwiseOR(position)

    return sort_array(transform(symbols, encode_kmer))


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number, then sort by hash."""

    def rehash_if_repeated(kmer: Column, i: Column) -> Column:
        base_hash = _kmer_hash(kmer)
        occurrence = i - count_below(kmers, base_hash)
        rehashed = _kmer_hash(xxhash64(base_hash, occurrence)).bitwiseOR(
            _kmer_position(kmer)
        )
        return when(get(kmers, i - 1) >= base_hash, rehashed).otherwise(kmer)

    return sort_array(transform(kmers, rehash_if_repeated))


def _tuple_hashes(ring: Column, config: OrderMinHash) -> Column:
    def get_kmer(index: Column) -> Column:
        kmer = get(ring, try_mod(index, size(ring)))
        return struct(
            _kmer_position(kmer).alias("place"), _kmer_hash(kmer).alias("content")
        )

    def hash_tuple(start_index: Column) -> Column:
        kmers = array(
            *(get_kmer(start_index + offset) for offset in range(config.tuple_size))
        )
        digits = F.hex(shiftrightunsigned(xxhash64(sort_array(kmers)["content"]), 32))
        return lpad(digits, _TUPLE_DIGITS, "0")

    origins = array(*(xxhash64(lit(i)) for i in range(config.tuples)))
    start_indices = transform(origins, lambda origin: count_below(ring, origin))
    return lower(concat_ws("", transform(start_indices, hash_tuple)))
