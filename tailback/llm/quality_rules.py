"""Rule-based quality filtering, with failures recorded as a bitmask in an audit table.

Texts are scanned once to compute metrics and set one bit per failed rule. A policy is a mask over
those bits, so evaluating another policy or running a rule ablation reads only the stored audit
table. Only built-in Spark functions are used, and computing the metrics requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tailback.functions.once import bind_once
from tailback.llm.columns import (
    expand_struct_once,
    row_as_struct,
    text_or_empty,
    words_of,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_MASK = 2**31 - 1

# Failure condition for each rule. Append only: a rule's position is its bit in stored audit tables.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "mostly_duplicate_lines": "100 * n_dup_lines > 80 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "some_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("v1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "mostly_duplicate_lines",
    ),
)
STRICT_POLICY = QualityPolicy(
    "v3", (*STANDARD_POLICY.rules, "some_symbols", "some_duplicate_lines")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_audit_table(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each input row.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated trigram.
    A null or empty text has all-zero metrics and fails ``too_few_words``.
    """
    return (
        _evaluate_rules(docs.select("doc_id", "text"))
        .select("row.doc_id", "*")
        .drop("row")
    )


def write_audit_table(docs: DataFrame, path: str) -> DataFrame:
    """Write the audit table to a new Parquet directory and return the stored table."""
    audit_df = build_audit_table(docs)
    audit_df.write.parquet(path)
    return docs.sparkSession.read.schema(audit_df.schema).parquet(path)


def apply_policy(
    audit_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``policy_version`` to an audit table."""
    policy_columns = {
        "base_failed": BASE_POLICY.failures() != 0,
        "kept": policy.failures() == 0,
        "policy_version": lit(policy.version),
    }
    return audit_df.withColumns(policy_columns)


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    return _evaluate_rules(docs).where(policy.failures() == 0).select("row.*")


def compute_ablations(
    audit_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count, per policy, what each rule rejects and what removing that rule would recover.

    The audit table is pre-aggregated by ``failure_bits``, which has low cardinality.
    ``failed_with_bits`` is a bitmask of the other rules that any document fails along with this one.
    """
    bitmask_counts = audit_df.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(RULE_BITS[rule]).alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failures, bit = col("failures"), col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    return (
        bitmask_counts.select("docs", "words", inline(array(*rule_structs)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", failures == 0).alias("kept_docs"),
            sum_if("docs", fails_rule).alias("failed_docs"),
            sum_if("docs", failures == bit).alias("regained_docs"),
            sum_if("words", failures == bit).alias("regained_words"),
            bit_or(when(fails_rule, failures - bit).otherwise(0)).alias(
                "failed_with_bits"
            ),
        )
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, with its text metrics and ``failure_bits``."""
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select(
        row_as_struct(docs),
        words_of(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(words, col("triples")),
        "n_lines": size(lines),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    bits = (
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    return (
        tokenized_df.withColumn("triples", _sorted_trigrams(words))
        .select("row", expand_struct_once(metrics_struct))
        .withColumn(
            "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")
        )
    )


def _sorted_trigrams(words: Column) -> Column:
    """Sort word trigrams, packed into longs for speed: hash in the high bits, position in the low."""

    def encode_trigram(first_word: Column, pos: Column) -> Column:
        trigram_hash = xxhash64(first_word, words[pos + 1], words[pos + 2])
        return trigram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, encode_trigram))


def _count_words_in_repeats(words: Column, trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Hashes only identify candidates, which are sorted and compared by text to rule out collisions.
    """

    def has_duplicate_hash(trigram: Column, i: Column) -> Column:
        lower_bound = trigram.bitwiseAND(~_POSITION_MASK)
        upper_bound = trigram.bitwiseOR(_POSITION_MASK)
        return (get(trigrams, i - 1) >= lower_bound) | (
            get(trigrams, i + 1) <= upper_bound
        )

    def decode_trigram(trigram: Column) -> Column:
        pos = trigram.bitwiseAND(_POSITION_MASK).cast("int")
        phrase = concat_ws(" ", F.slice(words, pos + 1, 3))
        return struct(phrase.alias("phrase"), pos.alias("place"))

    def find_duplicate_positions(candidates: Column) -> Column:
        def is_duplicate(candidate: Column, i: Column) -> Column:
            return candidate.phrase.isin(
                get(candidates, i - 1).phrase, get(candidates, i + 1).phrase
            )

        return F.filter(candidates, is_duplicate)["place"]

    positions = bind_once(
        sort_array(transform(F.filter(trigrams, has_duplicate_hash), decode_trigram)),
        find_duplicate_positions,
    )
    covered_positions = transform(positions, lambda pos: array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(covered_positions)))
