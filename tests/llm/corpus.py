"""Small test corpora. All texts are synthetic."""

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "words",
        "ring",
        "draw",
        "rank",
        "target",
        "ticket",
        "value",
        "start",
        "node",
    ),
    *(
        "score",
        "ids",
        "shard",
        "repeats",
        "fingerprint",
        "findings",
        "n_words",
        "a.b",
        "c`d",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ster",
        "un",
        "é",
        "ra",
        "tion",
        "be",
        "ß",
        "dor",
        "ve",
    ]

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "in", "to", "a", "is", "was"])
        stem = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return stem + rng.choice(["", "", "", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "one"),
    (5, "naïve 日本語 😀    x\x00y  \n\n two ,three. <|endoftext|> it's"),
    (6, generate_text(6, 120)),
    (6, generate_text(6, 120)),
    (7, generate_text(7, 90)),
    (7, generate_text(70, 200)),
    (None, generate_text(8, 80)),
    (None, None),
    (-(2**63), generate_text(9, 60) + "\nsame line\n\nsame line\n \n"),
    (2**63 - 1, generate_text(10, 30_000)),
    (11, "again and " * 300),
    (12, "x" * 3000),
]


def table(spark: SparkSession, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def shared_word_spans(texts: list[str | None], n: int) -> list[list[tuple[int, int]]]:
    """Find, by brute force, each text's word spans covered by n-grams shared with another text."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    ngrams_by_doc = [
        [words[i : i + n] for i in range(len(words) - n + 1)] for words in tokenized
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    spans = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        covered = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                covered[i : i + n] = b"x" * n
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
