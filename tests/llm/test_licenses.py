import pyarrow as pa
import pytest

from tailback.llm import license_model, queries
from tailback.llm.batches import Texts
from tailback.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from tailback.llm.licenses import fit_license_model, with_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

# Synthetic notices, all worded differently from the templates.
HELD_OUT_CASES = {
    "This project is licensed under the MIT license, see the file LICENSE.": {"mit"},
    "The code is made available under the Apache License 2.0": {"apache"},
    "Photo by a reader, licensed under CC BY-SA 4.0, cropped.": {"cc-by-sa"},
    "Text is available under CC BY 4.0 unless noted.": {"cc-by"},
    "It is distributed under the GNU Lesser General Public License v2.1.": {"lgpl"},
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": {"all-rights-reserved"},
    "All rights reserved. Released under the MIT License.": {
        "mit",
        "all-rights-reserved",
    },
    "Taxis must be licensed under the transport act.": set(),
    "Licensed under the Example Community License.": set(),
    "The rights of all were reserved for later.": set(),
}
DECLARED_LICENSE_CASES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "All rights reserved.": "all-rights-reserved",
}


@pytest.fixture(scope="module")
def model():
    return license_model.fit([generate_text(seed, seed % 90) for seed in range(2000)])


def confirmed(model, paragraph: str) -> set[str]:
    findings = model.findings(Texts.from_arrow(pa.array([paragraph])))
    return {
        family
        for _, family, _, similarity in findings
        if similarity >= license_model.MIN_SIMILARITY
    }


def test_detects_templates_in_prose_and_rejects_hard_negatives(model):
    expected = {
        notice: {family} for family, notices in TEMPLATES.items() for notice in notices
    }
    expected |= {sentence: set() for sentence in HARD_NEGATIVES}
    for prefix in ("", generate_text(-1, 200)):
        assert {
            text: confirmed(model, f"{prefix} {text}") for text in expected
        } == expected


def test_classifies_held_out_notices(model):
    assert {text: confirmed(model, text) for text in HELD_OUT_CASES} == HELD_OUT_CASES


def test_findings_report_paragraph_offsets_among_edge_case_rows(spark, model):
    notice = "Permission to use, copy, modify, and/or distribute this\nsoftware for any purpose "
    notice += "with\nor without fee is hereby granted.\n"
    text = f"{generate_text(1, 20_000)}\n{notice}More text."
    actual = with_licenses(table(spark, [*EDGE_CASE_ROWS, (50, text)]), model).collect()
    (licensed,) = [row for row in actual if row.license != "unknown"]
    (finding,) = licensed.findings
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and licensed.licenses == ["isc"]
    assert text.encode()[finding.start : finding.end].decode() == notice
    assert finding.probability > 0.9 and finding.template_likeness == 1


def test_model_trains_on_edge_case_and_empty_inputs(odd_docs, no_docs):
    assert with_licenses(no_docs, fit_license_model(odd_docs)).collect() == []
    assert confirmed(fit_license_model(no_docs), "All rights reserved.") == {
        "all-rights-reserved"
    }


def test_query_detects_exactly_the_declared_licenses(spark, data_dir):
    expected = {
        doc.doc_id: {
            family
            for line, family in DECLARED_LICENSE_CASES.items()
            if line in doc.text
        }
        for doc in queries.load_documents(spark, data_dir).collect()
    }
    actual = queries.license_scan(spark, data_dir).collect()
    assert {row.doc_id: set(row.licenses) for row in actual} == expected
