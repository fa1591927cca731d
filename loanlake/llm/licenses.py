"""Detect license statements with ordered signature rules, using only DataFrame functions and no shuffle.

The rules are defined in ``license_rules.txt``. A keyword prefilter runs only the rules whose keyword occurs in the
text, so most texts skip all rules. Overlapping detections are then resolved:

1. A detection nested in another is dropped, so "Lesser General Public License" does not also match the GPL. For
   identical spans, the highest priority is kept, with ties broken by the earliest rule.
2. Any remaining detection that overlaps one of higher priority is dropped.
"""

import json
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    create_map,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loanlake.llm.corpus import select_texts
from loanlake.llm.expressions import bind

# Rule kinds in ascending priority order, mapped to the confidence that the detected license applies.
CONFIDENCE = {
    "mention": 0.4,
    "base": 0.6,
    "name": 0.6,
    "notice": 0.9,
    "text": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_PATTERN_MACROS = {
    "{under}": "(?:(?:{l}d|released|distributed|published|available|provided|covered) under(?: the terms of)?"
    "|under the terms of)(?: the| an?)?",
    "{later}": "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "{l}": "licen[sc]e",
    "{v}": "(?:version |ver |v ?)?",
}
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<label: string, kind: string, keyword: string, pattern: string, priority: int, place: int>>"


class Rule(NamedTuple):
    """A regex over lowercase words separated by single spaces, with a keyword that every match contains."""

    label: str | None
    kind: str
    keyword: str
    pattern: str


def load_default_rules() -> list[Rule]:
    rules_text = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
    for macro, pattern in _PATTERN_MACROS.items():
        rules_text = rules_text.replace(macro, pattern)
    lines = (
        line.split(maxsplit=3)
        for line in rules_text.splitlines()
        if line and not line.startswith("#")
    )
    return [Rule(None if label == "-" else label, *rest) for label, *rest in lines]


def scan(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``detections``, ``base`` detections, sorted ``labels`` and ``score``.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for A-Z. Each
    detection has a ``label``, a ``kind``, and zero-based ``first_word`` and ``last_word`` indexes. ``detections`` holds
    the matches left after overlap suppression, in text order. ``base`` holds every match of the base rules, whose
    labels count even if suppressed. The score is the maximum confidence across both.

    Null or empty text has no words, no detections and a score of 0. Rows are scanned independently, regardless of id.
    """
    rules = load_default_rules() if rules is None else rules

    def scan_words(words: Column) -> Column:
        def build_result(matches: Column) -> Column:
            base_matches = F.filter(
                matches, lambda detection: detection["kind"] == "base"
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                _format_detections(
                    bind(_drop_nested_matches(matches), _resolve_overlaps_by_priority)
                ).alias("detections"),
                _format_detections(base_matches).alias("base"),
            )

        return bind(_find_matches(words, rules), build_result)

    scan_result = bind(regexp_extract_all("text", lit(_WORD), 0), scan_words)
    detections = concat("detections", "base")
    confidence = create_map(
        *(lit(item) for entry in CONFIDENCE.items() for item in entry)
    )
    summary_columns = {
        "labels": distinct_labels(detections),
        "score": coalesce(
            array_max(transform(detections, lambda match: confidence[match["kind"]])),
            lit(0.0),
        ),
    }
    return (
        select_texts(docs)
        .select("doc_id", inline(array(scan_result)))
        .withColumns(summary_columns)
    )


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(array_compact(detections["label"])))


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches, sorted so each follows any match that contains it or takes precedence on the same span.

    Rules run against index-prefixed words (`` 0:first 1:second ``), so each match includes its own position.
    """
    rule_records = [
        rule._asdict()
        | {"priority": list(CONFIDENCE).index(rule.kind), "place": index}
        | {
            "pattern": r"(?i) \d+:(?:"
            + rule.pattern.replace(" ", r"(?: \d+:)")
            + ")(?= )"
        }
        for index, rule in enumerate(rules)
    ]
    keywords = sorted({rule.keyword for rule in rules})

    def build_detection(rule: Column, match: Column) -> Column:
        first, last = (
            regexp_extract(match, regex, 1).cast("long")
            for regex in (r"^ (\d+)", r" (\d+):[^ ]*\z")
        )
        fields = {
            "first": first,
            "longer": -last,
            "higher": -rule["priority"],
            "place": rule["place"],
            "last": last,
        }
        fields |= {name: rule[name] for name in ("priority", "label", "kind")}
        return struct(*(field.alias(name) for name, field in fields.items()))

    def apply_rules(keyword_hits: Column, indexed_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return transform(
                regexp_extract_all(indexed_text, rule["pattern"], 0),
                lambda match: build_detection(rule, match),
            )

        all_rules = from_json(lit(json.dumps(rule_records)), _RULES_SCHEMA)
        candidate_rules = F.filter(
            all_rules, lambda rule: array_contains(keyword_hits, rule["keyword"])
        )
        return sort_array(flatten(transform(candidate_rules, match_rule)))

    def match_if_any_keyword(keyword_hits: Column) -> Column:
        indexed_words = transform(
            words, lambda word, i: concat(lit(" "), i.cast("string"), lit(":"), word)
        )
        matches = bind(
            concat(array_join(indexed_words, ""), lit(" ")),
            lambda text: apply_rules(keyword_hits, text),
        )
        return when(size(keyword_hits) > 0, matches).otherwise(array())

    lowercase_words = transform(words, lambda word: lower(word))
    return bind(
        array_distinct(F.filter(lowercase_words, lambda word: word.isin(keywords))),
        match_if_any_keyword,
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop nested matches in a single pass, keeping those that end after all preceding matches."""

    def flag_outermost(acc: Column, detection: Column) -> Column:
        flags = concat(
            acc["flags"], when(detection["last"] > acc["reach"], "1").otherwise("0")
        )
        return struct(
            greatest(acc["reach"], detection["last"]).alias("reach"),
            flags.alias("flags"),
        )

    initial = struct(lit(-1).cast("long").alias("reach"), lit("").alias("flags"))
    flags = split(aggregate(matches, initial, flag_outermost)["flags"], "")
    return array_compact(
        zip_with(matches, flags, lambda detection, flag: when(flag == "1", detection))
    )


def _resolve_overlaps_by_priority(outermost: Column) -> Column:
    """Drop detections that overlap one of higher priority.

    Start positions are distinct at this point, so the longest span bounds how many neighbours need to be checked.
    """

    def filter_overlaps(max_span: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            def suppresses(other: Column) -> Column:
                overlaps = (other["first"] <= match["last"]) & (
                    match["first"] <= other["last"]
                )
                return overlaps & (other["priority"] > match["priority"])

            return ~exists(
                F.slice(
                    outermost, greatest(index + 1 - max_span, lit(1)), 2 * max_span + 1
                ),
                suppresses,
            )

        return F.filter(outermost, should_keep)

    return bind(
        array_max(
            transform(outermost, lambda match: match["last"] - match["first"])
        ).cast("int"),
        filter_overlaps,
    )


def _format_detections(detections: Column) -> Column:
    aliases = {
        "label": "label",
        "kind": "kind",
        "first": "first_word",
        "last": "last_word",
    }
    return transform(
        detections,
        lambda match: struct(
            *(match[field].alias(name) for field, name in aliases.items())
        ),
    )
