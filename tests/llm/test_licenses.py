"""Test license detection by diagonal voting (grouping template matches by alignment offset)."""

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows
from wattmix.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from wattmix.llm.licenses import find_spans, scan_licenses

WORDS = [f"w{i}" for i in range(40)]
SYNTHETIC_TEMPLATES = [LicenseTemplate("invented", " ".join(WORDS))]


def test_merges_nearby_diagonals_after_insertions_and_deletions(spark):
    template_variants = [
        WORDS,
        WORDS[:10] + ["two", "more"] + WORDS[10:25] + WORDS[26:],
        WORDS + WORDS,
        WORDS[:20],
        WORDS[:20] + ["far"] * 30 + WORDS[20:],
        WORDS[::-1],
    ]
    rows = [
        (n, f"{generate_text(n, 7)} {', '.join(words).upper()}!")
        for n, words in enumerate(template_variants)
    ]
    spans_df = find_spans(documents(spark, rows), SYNTHETIC_TEMPLATES).drop(
        "label", "base"
    )
    assert_rows(
        spans_df,
        [(0, 7, 47, 1.0), (1, 7, 48, 39 / 41), (2, 7, 47, 1.0), (2, 47, 87, 1.0)],
    )


def test_detects_every_notice_template_embedded_in_text(spark):
    rows = [
        (n, f"{generate_text(n)}\n# {template.wording}\n{generate_text(-n)}")
        for n, template in enumerate(NOTICE_TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (
            NOTICE_TEMPLATES[row.doc_id].label in row.labels.split(",")
            and row.score == 1
        )


def test_counts_each_license_name_occurrence_and_ignores_near_misses(spark):
    texts = [
        "MIT license mit_LICENSE; the GNU General\nPublic License. All rights reserved",
        "permit license, mit licensed, general public, M\u0130T license, mit\u00a0license",
    ]
    assert_rows(
        scan_licenses(
            documents(spark, [*enumerate(texts), (0, texts[0]), (None, "mit license")])
        ),
        [
            *[(0, 12, 3, 0, 6, "gpl,mit", "gpl,mit,proprietary", 1.0)] * 2,
            (1, 9, 0, None, None, "", "", 0.0),
            (None, 2, 1, 0, 0, "mit", "mit", 1.0),
        ],
    )


def test_returns_one_result_per_edge_case_row(odd_docs):
    results = scan_licenses(odd_docs).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.first_word) for row in results if row.n_base} == {
        (10, 120_000),
        (2**62, 80),
    }
    assert (None, 0, 0, None, None, "", "", 0.0) in results
