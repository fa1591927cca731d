"""Test license rules on synthetic notices, and the scan against a brute-force reference implementation."""

import re
from collections import Counter
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlake.llm import licenses, queries
from loanlake.llm.corpus import read_table
from loanlake.llm.licenses import Rule
from tests.llm.samples import documents, make_edge_case_rows, reference_tokenize
from tests.rows import collect_sorted, get_executed_plan

RULES = licenses.load_default_rules()
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Copyright 2020. All rights\nreserved.": ["proprietary"],
    "This is not released under the BSD license.": [],
    "Er kam mit dem Zug. Submit license fees to the general public.": [],
    "MİT LICENSE and mitlicense and mit licenseé": [],
}


def reference_detections(text: str | None) -> tuple:
    normalized_text = " ".join(reference_tokenize(text))
    spans = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(
            rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text, re.ASCII
        ):
            first, last = (
                normalized_text.count(" ", 0, offset) for offset in match.span()
            )
            spans.append(
                (
                    first,
                    last,
                    list(licenses.CONFIDENCE).index(rule.kind),
                    -rule_index,
                    rule,
                )
            )

    def covers(a: tuple, b: tuple) -> bool:
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2:4] > b[2:4])

    outermost = [
        span for span in spans if not any(covers(other, span) for other in spans)
    ]
    detections = [
        b
        for b in outermost
        if not any(a[0] <= b[1] and b[0] <= a[1] and a[2] > b[2] for a in outermost)
    ]
    return tuple(
        (rule.label, rule.kind, first, last)
        for first, last, _, _, rule in sorted(detections)
    )


def make_rule_examples(rule: Rule) -> list[str]:
    examples = []

    @settings(
        database=None,
        derandomize=True,
        deadline=None,
        max_examples=8,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True))
    def collect_example(text):
        examples.append(text)

    collect_example()
    return examples


def test_assigns_expected_labels_to_notices(spark):
    actual = collect_sorted(
        licenses.scan(documents(spark, list(enumerate(NOTICES)))).selectExpr(
            "doc_id", "string(labels)"
        )
    )
    assert [labels for _, labels in actual] == [
        f"[{', '.join(labels)}]" for labels in NOTICES.values()
    ]


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    examples = {rule: make_rule_examples(rule) for rule in RULES}
    assert len(examples) > 250
    assert not [
        rule
        for rule, texts in examples.items()
        if any(rule.keyword not in text.split() for text in texts)
    ]

    rng = Random(8)
    phrases = [text for texts in examples.values() for text in texts]
    rng.shuffle(phrases)
    texts = [
        rng.choice([" ", ",\n", " - "]).join(phrases[start : start + 5])
        for start in range(0, len(phrases), 5)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()[:12]]
    actual = licenses.scan(documents(spark, rows)).collect()
    assert {row.doc_id: tuple(map(tuple, row.detections)) for row in actual} == {
        doc_id: reference_detections(text) for doc_id, text in rows
    }


def test_overlapping_detections_keep_higher_priority(spark):
    rules = [
        Rule("low", "name", "b", "a b"),
        Rule("high", "notice", "b", "b c"),
        Rule("equal", "notice", "d", "c d"),
    ]
    (row,) = licenses.scan(documents(spark, [(1, "A b c d")]), rules).collect()
    assert (row.labels, row.score) == (["equal", "high"], 0.9)


def test_scans_edge_case_rows_and_repeated_notices_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "the GNU Lesser General Public License; " * 5_000),
    ]
    actual = licenses.scan(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.n_words) for row in actual) == Counter(
        (i, len(reference_tokenize(t))) for i, t in rows
    )
    (matched_row,) = [row for row in actual if row.score]
    assert (len(matched_row.base), len(matched_row.detections), matched_row.labels) == (
        5_000,
        5_000,
        ["gpl", "lgpl"],
    )
    assert licenses.scan(documents(spark, [])).collect() == []


def test_query_reports_base_phrases_without_python_udfs_or_shuffle(spark, data_root):
    def summarize_base_phrases(text: str) -> tuple:
        words = reference_tokenize(text)
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        labels_by_position = {
            start: BASE_PHRASES[phrase]
            for start, phrase in ngrams
            if phrase in BASE_PHRASES
        }
        first = min(labels_by_position, default=None)
        last = max(labels_by_position, default=None)
        return (
            len(words),
            len(labels_by_position),
            first,
            last,
            ",".join(sorted(set(labels_by_position.values()))),
        )

    result = queries.license_labels(spark, f"{data_root}/sf0.01")
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").collect()
    assert collect_sorted(result.drop("labels", "score")) == sorted(
        (doc.doc_id, *summarize_base_phrases(doc.text)) for doc in docs
    )
