from collections import Counter

import pytest

from tailback.llm import queries
from tailback.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    RULE_BITS,
    STRICT_POLICY,
    compute_ablations,
    apply_policy,
    build_audit_table,
    filter_by_policy,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, sorted_rows, table

ROWS = [
    *EDGE_CASE_ROWS,
    (20, generate_text(20, 49)),
    (21, generate_text(20, 50)),
    (22, generate_text(22, 100).replace(" ", "#*$ ")),
    (23, generate_text(23, 100) + "\nmenu" * 3),
    (24, "a b c a b c d a\tb\nc e"),
]


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        len(lines),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return build_audit_table(table(spark, ROWS))


def test_metrics_match_brute_force(ledger):
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in ROWS]
    assert sorted_rows(ledger.drop("failure_bits").collect()) == sorted_rows(expected)


def test_policies_keep_different_docs_from_same_audit_table(ledger):
    def get_kept_ids(*policy):
        return {
            row.doc_id for row in apply_policy(ledger, *policy).where("kept").collect()
        }

    assert get_kept_ids(BASE_POLICY) & {1, 2, 11, 20, 21, 22, 23} == {21, 22, 23}
    assert get_kept_ids(BASE_POLICY) - get_kept_ids() == {22}
    assert 23 in get_kept_ids() - get_kept_ids(STRICT_POLICY)


def test_ablations_match_dropping_each_rule(ledger):
    failure_bits = [row.failure_bits for row in ledger.collect()]
    ablations = {
        (row.policy_version, row.rule): row
        for row in compute_ablations(ledger).collect()
    }
    for policy in POLICIES:
        for rule in policy.rules:
            row, ablated_mask = (
                ablations.pop((policy.version, rule)),
                policy.mask - RULE_BITS[rule],
            )
            assert row.kept_docs == sum(not bits & policy.mask for bits in failure_bits)
            assert row.kept_docs + row.regained_docs == sum(
                not bits & ablated_mask for bits in failure_bits
            )
            assert row.failed_docs == sum(
                bool(bits & RULE_BITS[rule]) for bits in failure_bits
            )
    assert not ablations


def test_filter_preserves_schema_and_passing_rows(odd_docs, no_docs):
    filtered_df = filter_by_policy(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        [*EDGE_CASE_ROWS[5:10], *EDGE_CASE_ROWS[11:13]]
    )
    assert (
        filter_by_policy(no_docs).collect()
        == compute_ablations(build_audit_table(no_docs)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.rule_ledger(spark, data_dir), data_dir, queries.RULE_LEDGER_SQL
    )
