"""Licence detection, checked against brute-force matching and common licence notices."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tallyloom.llm import licences, queries
from tallyloom.llm.corpus import read_documents
from tallyloom.llm.licence_templates import LICENCE_TEXTS, Template, standard_templates
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_sample_dir

MATCHER = licences.LicenceMatcher(standard_templates(), 0.85)


def match_licences(text):
    return [match.licence for match in MATCHER.matches(text.encode())]


def dice(a, b):
    bigrams_a = Counter(pairwise(a))
    bigrams_b = Counter(pairwise(b))
    return 2 * (bigrams_a & bigrams_b).total() / (bigrams_a.total() + bigrams_b.total())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_never_drops_best_passage(threshold):
    rng = Random(0)
    for _ in range(300):
        templates = [rng.choices("abcd", k=rng.randint(2, 12)) for _ in range(3)]
        words = rng.choices("abcdx", k=rng.randint(0, 20))
        matcher = licences.LicenceMatcher(
            [Template("", "", " ".join(template)) for template in templates], threshold
        )
        passages = [
            words[start:end]
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        ]
        best_score = max(
            (dice(passage, template) for passage in passages for template in templates),
            default=0,
        )
        actual_score = max(
            (match.dice for match in matcher.matches(" ".join(words).encode())),
            default=0,
        )
        assert actual_score == (best_score if best_score >= threshold else 0)


def test_candidates_exclude_templates_too_long_for_text():
    bigram_positions = {
        bigram: [pos]
        for pos, bigram in enumerate(pairwise("all rights reserved".split()))
    }
    templates = standard_templates()
    assert [templates[n].text for n in MATCHER.candidates(bigram_positions)] == [
        "All rights reserved."
    ]


def test_every_template_is_detected_within_surrounding_text():
    prefix = generate_text(Random(1), 50)
    suffix = generate_text(Random(2), 50)
    for template in standard_templates():
        assert match_licences(f"{prefix} {template.text} {suffix}") == [
            template.licence
        ], template


def test_matching_tolerates_case_comment_markers_spelling_and_small_edits():
    edited = LICENCE_TEXTS["MIT"].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"
    )
    (match,) = MATCHER.matches(edited.upper().replace("\n", "\n// ").encode())
    assert match.licence == "MIT" and 0.9 < match.dice < 1
    assert match_licences("Licenced under the MIT Licence") == ["MIT"]


@pytest.mark.parametrize(
    "text",
    ["licensed under the Example License", "She studied at MIT", "all rights matter"],
)
def test_text_without_known_licence_does_not_match(text):
    assert match_licences(text) == []


def test_spans_use_code_points_and_strictest_granted_licence_is_reported(spark):
    text = "İ🙂 All rights reserved. Released under the MIT License; licensed under CC BY-NC 4.0."
    row = licences.detect_licences(make_documents_df(spark, [(1, text)])).first()
    notices = [
        "All rights reserved",
        "Released under the MIT License",
        "licensed under CC BY-NC 4.0",
    ]
    assert [text[match.start : match.end] for match in row.matches] == notices
    assert (row.licence, row.category, row.dice) == ("CC-BY-NC-4.0", "restricted", 1.0)


def test_edge_case_rows_have_no_licence_and_notice_after_long_text_is_detected(spark):
    result_df = licences.detect_licences(make_edge_case_documents_df(spark)).selectExpr(
        "doc_id", "licence", "size(matches)"
    )
    assert_rows(result_df, [(doc_id, None, 0) for doc_id, _ in make_edge_case_rows()])
    assert licences.detect_licences(make_documents_df(spark, [])).collect() == []
    assert match_licences(generate_text(Random(3), 100_000) + LICENCE_TEXTS["ISC"]) == [
        "ISC"
    ]


def test_licence_report_matches_notices_in_sample_documents(spark):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "LicenseRef-all-rights-reserved",
    }
    expected = [
        (
            row.doc_id,
            next(
                (
                    licence
                    for phrase, licence in licence_by_phrase.items()
                    if phrase in row.text
                ),
                None,
            ),
        )
        for row in read_documents(spark, get_sample_dir("sf0.01")).collect()
    ]
    report_df = queries.licence_report(spark, get_sample_dir("sf0.01"))
    assert_rows(report_df.select("doc_id", "licence"), expected)
