"""Detect license declarations in documents, paragraph by paragraph and without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    get,
    lit,
    size,
    split,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

from tailback.llm import license_model
from tailback.llm.batches import Texts, list_array
from tailback.llm.columns import text_or_empty
from tailback.llm.license_model import FAMILIES, MIN_SIMILARITY, UNKNOWN, LicenseModel
from tailback.llm.sampling import collect_deterministic_sample
from tailback.llm.tasks import with_computed_columns

SAMPLE_PARAGRAPHS = 3000
SAMPLE_CHARACTERS = 2000

_FINDING_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "template_likeness": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


def fit_license_model(
    docs: DataFrame,
    max_paragraphs: int = SAMPLE_PARAGRAPHS,
    max_chars: int = SAMPLE_CHARACTERS,
) -> LicenseModel:
    """Train a model to distinguish license declarations from ordinary text in this corpus.

    Samples up to ``max_paragraphs`` lines, each truncated to ``max_chars`` characters. If ``docs``
    is empty, the model is trained on the templates and hard negatives only.
    """

    def sample_line(sampled_docs: DataFrame) -> DataFrame:
        lines = split(text_or_empty(), "\n")
        line = get(lines, (col("ticket") % size(lines)).cast("int"))
        return sampled_docs.withColumn("value", substring(line, 1, max_chars))

    sample = collect_deterministic_sample(docs, max_paragraphs, sample_line)
    return license_model.fit(Texts.from_arrow(sample).strings())


def with_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``findings``, ``licenses`` (the confirmed families) and ``license`` (the first of them).

    Each finding holds the predicted family, the paragraph's UTF-8 byte range, the probability, the
    similarity to the family's closest template and whether that similarity confirms the prediction.
    Texts with no confirmed finding, including null and empty ones, get the license ``unknown``.
    Every paragraph of every text is classified.
    """
    schema = f"findings array<{from_arrow_type(_FINDING_TYPE).simpleString()}>"
    scanned = with_computed_columns(docs, partial(_scan_batch, model), schema)
    families = F.filter("findings", lambda finding: finding.confirmed)["family"]
    first_family = coalesce(get(families, 0), lit(FAMILIES[UNKNOWN]))
    return scanned.withColumns(
        {"license": first_family, "licenses": array_distinct(families)}
    )


def split_paragraphs(texts: Texts) -> Texts:
    """Split on newlines, except where a sentence continues in lowercase on the next line."""
    data = texts.data
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    next_is_lowercase = (data[newlines + 1] >= ord("a")) & (
        data[newlines + 1] <= ord("z")
    )
    is_wrapped = next_is_lowercase & ~np.isin(data[newlines - 1], list(b".!?\n"))
    return Texts(data, np.union1d(texts.offsets, newlines[~is_wrapped] + 1))


def _scan_batch(model: LicenseModel, strings: pa.Array) -> list:
    texts = Texts.from_arrow(strings)
    paragraphs = split_paragraphs(texts)
    text_ids = np.searchsorted(texts.offsets, paragraphs.offsets[:-1], side="right") - 1
    finding_text_ids, findings = [], []
    for paragraph_id, family, probability, similarity in sorted(
        model.findings(paragraphs)
    ):
        start, end = (
            paragraphs.offsets[paragraph_id : paragraph_id + 2]
            - texts.offsets[text_ids[paragraph_id]]
        )
        finding_text_ids.append(text_ids[paragraph_id])
        findings.append(
            (family, start, end, probability, similarity, similarity >= MIN_SIMILARITY)
        )
    offsets = np.searchsorted(finding_text_ids, np.arange(len(texts) + 1))
    return [list_array(offsets, pa.array(findings, _FINDING_TYPE))]
