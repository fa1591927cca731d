"""URL filtering with explicit allow/block rules and a gradient-boosted tree classifier as the fallback.

The classifier uses only lexical URL features and suffix block rates, so it generalises to hosts that are not on any
list yet.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    split,
    translate,
    when,
)

from loanlake.llm.corpus import valid_utf8_or_empty
from loanlake.llm.expressions import match_coverage, entropy
from loanlake.llm.trees import Classifier, fit_classifier
from loanlake.operators.joins import lookup_join, source_partition
from loanlake.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 40_000

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
SUFFIX_PRIOR_URLS = 20

# Keywords that indicate gambling, pharmacy, adult, advertising and malware hosts.
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "tracker",
    "viagra",
    "warez",
    "xxx",
)

_SUFFIXES = ("host_suffix", "file_suffix")


@dataclass(frozen=True)
class UrlModel:
    """A fitted classifier, with lookup tables of URL counts and risk per host suffix and file suffix."""

    classifier: Classifier
    suffix_statistics: Mapping[str, DataFrame]


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: ``label`` is 1 if any host token is in ``keywords``."""
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return _parse_urls(pages).select("url", has_keyword.cast("int").alias("label"))


def train(labelled_df: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Train the URL model on rows of ``url`` and ``label`` (1 to block, 0 to allow).

    Suffix statistics cover all labelled URLs, and the classifier is fitted on at most ``max_urls`` of them. Rows are
    deduplicated, and those with any other label are dropped. If only one class is present, the model always predicts
    it. If there are no valid labels, it allows every URL.
    """
    valid_df = labelled_df.select(
        "url", col("label").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    urls = materialize(_parse_urls(valid_df.distinct(), "label"))
    global_rate = urls.agg(avg("label")).first()[0] or 0.0
    excess_rate = (F.sum("label") - global_rate * count("*")) / (
        count("*") + SUFFIX_PRIOR_URLS
    )
    suffix_stats = {
        suffix: materialize(
            urls.groupBy(suffix).agg(
                count("*").alias(f"{suffix}_urls"), excess_rate.alias(f"{suffix}_risk")
            )
        )
        for suffix in _SUFFIXES
    }
    estimator = GBTClassifier(
        maxIter=15, maxDepth=4, stepSize=0.3, minInstancesPerNode=2, seed=1
    )
    return UrlModel(
        fit_classifier(
            estimator, _with_statistics(urls, suffix_stats), _build_features(), max_urls
        ),
        suffix_stats,
    )


def judge(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each URL and return its ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``score``.

    ``rules`` maps patterns such as ``example.org/en/`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with ties broken
    alphabetically. If no rule matches, the URL is blocked when its classifier score is at least ``threshold``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path from there to a
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which is still scored as usual.
    Duplicate rows and rows with null ids are preserved.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    urls = _with_statistics(_parse_urls(pages, "page_id"), model.suffix_statistics)
    scored_df = model.classifier.with_score(urls, _build_features()).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(col("rule").isNull(), col("score") >= threshold).otherwise(
        col("rule").isin(block_rules)
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    host, path, query = (
        regexp_extract("url", r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }
    suffixes = {
        "host_suffix": regexp_extract(
            "host", r"\.([a-z][a-z0-9-]{0,62})(?::\d+)?\z", 1
        ),
        "file_suffix": lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
    }
    return (
        df.select(*passthrough_cols, valid_utf8_or_empty("url").alias("url"))
        .withColumns(parts)
        .withColumns(suffixes)
    )


def _with_statistics(
    urls: DataFrame, suffix_stats: Mapping[str, DataFrame]
) -> DataFrame:
    for suffix, stats_df in suffix_stats.items():
        urls = lookup_join(urls, stats_df, [suffix], source_partition(), "left")
    return urls


def _build_features() -> dict[str, Column]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    stat_cols = [
        f"{suffix}_{metric}" for suffix in _SUFFIXES for metric in ("urls", "risk")
    ]
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "path_depth": regexp_count(path, lit(r"[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "url_digit_ratio": match_coverage(url, r"\d"),
        "host_digit_ratio": match_coverage(host, r"\d"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit(r"[^&;]+")),
        "escapes": regexp_count(url, lit(r"%\p{XDigit}{2}")),
        **{name: coalesce(name, lit(0)) for name in stat_cols},
    }


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        return when(host_matches & col("path").startswith(slash + path), rule)

    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))
    return coalesce(*map(match_rule, sorted_rules), lit(None).cast("string"))
