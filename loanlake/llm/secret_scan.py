"""Secret detection: regular expressions extract candidates, and a random forest filters out false positives.

The patterns favour recall, so they also match checksums, identifiers and placeholders. The classifier separates those
from secrets using a candidate's length, character class transitions, dictionary word coverage, document path and
surrounding words. It is trained on labelled findings with the columns returned by :func:`find_candidates`, so reviewed
findings can be used directly as training data.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake.functions.names import find_column
from loanlake.llm.corpus import (
    limit_arrow_batch_size,
    join_document_results,
    valid_utf8_or_empty,
)
from loanlake.llm.expressions import match_coverage, entropy, per_char_ratio
from loanlake.llm.trees import Classifier, fit_classifier
from loanlake.sources.storage import materialize

THRESHOLD = 0.5
MAX_TRAINING_FINDINGS = 50_000
CONTEXT_CHARS = 60
MASK = "[SECRET]"

_PROVIDER_PREFIX = (
    "(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_)"
)
_KEY_ARMOUR = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"(?:\r?\n(?: *[\w-]+: [^\n]*\n){1,4})?"
_KEY_BODY = rf"[A-Za-z0-9+/=\s\\]+-----END {_KEY_ARMOUR}"
_TRUNCATED_KEY_BODY = r"(?:\s+[A-Za-z0-9+/=]{24,})+"
_SECRET_NAME = r"(?i:key|secret|token|pass|pwd|credential|auth)[\w.-]{0,30}"

# Each pattern's single capture group is the candidate. For candidates with the same start offset, prefer the longest,
# then the kind listed first. Patterns use only regex syntax supported by both Python and Arrow.
PATTERNS = {
    "private_key": rf"(-----BEGIN {_KEY_ARMOUR}{_KEY_HEADERS}(?:{_KEY_BODY}|{_TRUNCATED_KEY_BODY}))",
    "provider_token": r"\b((?:AKIA|ASIA)[A-Z0-9]{16}\b|"
    + _PROVIDER_PREFIX
    + r"[\w-]{20,})",
    "web_token": r"\b(eyJ[\w-]{8,500}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]{0,100}:([^\s/@]{3,})@",
    "authorization": r"\b(?i:bearer|basic) ([\w+/.~-]{16,}=*)",
    "quoted_assignment": _SECRET_NAME
    + r"[\"']? {0,8}(?::=|=>|[:=]) {0,8}[\"']([^\s\"']{6,})[\"']",
    "bare_assignment": _SECRET_NAME + r" {0,8}[:=] {0,8}([^\s\"',;&=][^\s\"',;&]{5,})",
    "opaque": r"([A-Za-z0-9][\w+/-]{23,}=*)",
}

# Words and fragments that are common in placeholders, identifiers and prose, but not in random secrets.
DICTIONARY = """
    access account admin api app application auth base bearer build cache change changeme class client code com config
    connection content context core credential data database default demo dev dummy empty enter env environ error
    example fake false field file foo form format get handler header here hidden http index input insert item key list
    local login main manager method model module name new none not null number object option optional pass password path
    placeholder private process production provider public read redacted replace request required response sample secret
    self server service session set setting settings some source src static store string system test text the this todo
    token true type undefined unknown update url user util value var version with xxx your 123456 abcdef 000000 ation
    tion ment ing
""".split()

# Keywords in a candidate's context or document path that make it more or less likely to be a secret.
SECRET_WORDS = "secret|token|passw|pwd|credential|auth|bearer|(?:api|access|private|signing|encryption).?key"
DIGEST_WORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|etag|integrity|uuid|fingerprint|public|cache|[\W_]id\b"
SAMPLE_WORDS = "example|sample|dummy|fake|placeholder|mock|replace|your"
SAMPLE_PATHS = r"test|spec|fixture|example|sample|\bdocs?\b|readme|\.md$|lock"
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|pem|tf)$"
)

FINDING_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("path", pa.string()),
        *FINDING_SCHEMA,
    ]
)


def iter_candidates(text: str) -> Iterator[dict]:
    """Yield the non-overlapping candidates in ``text`` in order, each with its surrounding context on the same line."""
    matches = sorted(
        (match.start(1), -match.end(1), rank, kind)
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text, re.ASCII)
    )
    end = 0
    for start, negated_end, _, kind in matches:
        if start >= end:
            end = -negated_end
            before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
            after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
            yield dict(
                zip(
                    FINDING_SCHEMA.names,
                    (start, end, kind, text[start:end], before, after),
                )
            )


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``text_hash``, ``path``, ``start`` and ``end`` in code points,
    ``kind``, ``value``, and the text ``before`` and ``after`` it.

    Null and empty texts have no candidates, and duplicate rows produce duplicate candidates. The path is empty if its
    column is null or missing.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matching_docs = batch.filter(
                pc.match_substring_regex(batch["text"], "|".join(PATTERNS.values()))
            )
            rows = [
                doc | candidate
                for doc in matching_docs.to_pylist()
                for candidate in iter_candidates(doc["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)

    path = (
        valid_utf8_or_empty(path_column)
        if find_column(docs.columns, path_column)
        else lit("")
    )
    projected = docs.select(
        col("doc_id").cast("long"), path, valid_utf8_or_empty()
    ).toDF("doc_id", "path", "text")
    hashed = projected.withColumn("text_hash", xxhash64("text"))
    return limit_arrow_batch_size(hashed).mapInArrow(
        extract_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def train(findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS) -> Classifier:
    """Fit a random forest on at most ``max_findings`` candidates with ``label`` 1 (secret) or 0 (false positive).

    Other labels are ignored, null values become empty strings, and findings are deduplicated. If only one label occurs,
    it is predicted for every candidate. With no training data nothing can be ruled out, so every candidate is
    classified as a secret.
    """
    string_columns = (
        valid_utf8_or_empty(name).alias(name)
        for name in ("kind", "value", "before", "after", "path")
    )
    training_data = (
        findings.select(*string_columns, col("label").cast("int").alias("label"))
        .where("label IN (0, 1)")
        .distinct()
    )
    if training_data.isEmpty():
        return Classifier(None, only_label=1.0)
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=10, featureSubsetStrategy="0.4", seed=1
    )
    return fit_classifier(forest, training_data, _build_features(), max_findings)


def scan(
    docs: DataFrame,
    forest: Classifier,
    threshold: float = THRESHOLD,
    path_column: str = "source",
) -> DataFrame:
    """Run :func:`find_candidates`, adding the classifier's ``score`` and ``is_secret`` (``score >= threshold``)."""
    scored = forest.with_score(find_candidates(docs, path_column), _build_features())
    return scored.withColumn("is_secret", col("score") >= threshold)


def summarise_findings(
    docs: DataFrame, forest: Classifier, **scan_options
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_candidates`` and ``secrets`` (``start``, ``end``, ``kind`` and ``score``).

    Secret values are not included. Rows with the same id and text get the maximum scores across all their paths.
    """
    by_span = scan(docs, forest, **scan_options).groupBy(
        "doc_id", "text_hash", "start", "end", "kind"
    )
    spans = by_span.agg(
        F.max("score").alias("score"), bool_or("is_secret").alias("is_secret")
    )
    secret = when(col("is_secret"), struct("start", "end", "kind", "score"))
    summary = spans.groupBy("doc_id", "text_hash").agg(
        count("*").alias("n"), collect_list(secret).alias("secrets")
    )
    return join_document_results(docs, materialize(summary), "left").select(
        "key.doc_id",
        coalesce("n", lit(0)).alias("n_candidates"),
        sort_array(coalesce("secrets", array())).alias("secrets"),
    )


def redact(
    docs: DataFrame, forest: Classifier, mask: str = MASK, **scan_options
) -> DataFrame:
    """Replace every secret that :func:`scan` detects with ``mask``, preserving all rows and columns.

    If there is an ``n_chars`` column, it is recomputed for redacted texts. Other texts, including nulls, are unchanged.
    For rows with the same id and text, a secret detected under any of their paths is redacted from all of them.
    """

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def mask_spans(text: str, doc_spans: list[dict]) -> str:
            starts = [0, *(span["end"] for span in doc_spans)]
            ends = [*(span["start"] for span in doc_spans), len(text)]
            return mask.join(text[start:end] for start, end in zip(starts, ends))

        redacted = [
            doc_spans and mask_spans(text, doc_spans)
            for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(redacted, pa.string())

    secrets = (
        scan(docs, forest, **scan_options)
        .where("is_secret")
        .groupBy("doc_id", "text_hash")
    )
    spans = materialize(
        secrets.agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )
    affected_text = when(col("spans").isNotNull(), valid_utf8_or_empty("doc.text"))
    joined = join_document_results(docs, spans, "left").withColumn(
        "masked", mask_secrets(affected_text, "spans")
    )
    doc = col("doc")
    for name, new_value in {"text": col("masked"), "n_chars": length("masked")}.items():
        if column := find_column(docs.columns, name):
            doc = doc.withField(column, coalesce(new_value, col("doc")[column]))
    return joined.select(doc.alias("doc")).select("doc.*")


def _build_features() -> dict[str, Column]:
    value = col("value")
    before, after, path = (lower(name) for name in ("before", "after", "path"))
    preceding_words = regexp_extract(before, r"(?:\S+\s+){0,2}\S*\z", 0)
    transition_pattern = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
    return {
        "length": length(value),
        "entropy": entropy(value),
        "transitions": per_char_ratio(
            regexp_count(value, lit(transition_pattern)), value
        ),
        "letter_digit_transitions": per_char_ratio(
            regexp_count(value, lit(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])")), value
        ),
        "repeats": per_char_ratio(regexp_count(value, lit(r"(.)(?=\1)")), value),
        "digits": match_coverage(value, r"\d"),
        "code_symbols": match_coverage(value, r"[_.$<>{}()]"),
        "dictionary_coverage": match_coverage(
            lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "secret_word_before": preceding_words.rlike(SECRET_WORDS),
        "digest_word_before": preceding_words.rlike(DIGEST_WORDS),
        "sample_word_nearby": concat_ws(" ", before, lower(value), after).rlike(
            SAMPLE_WORDS
        ),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "config_path": path.rlike(CONFIG_PATHS),
        **{kind: col("kind") == kind for kind in PATTERNS},
    }
