"""Tests for URL rules on handwritten cases and for the classifier on unseen hosts. All URLs are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from loanlake.llm import queries, url_filter
from loanlake.llm.expressions import entropy
from tests.rows import apply_to_texts, collect_sorted, table

LABELLED_URL_SCHEMA = "url string, label int"

# Each case is (URL, expected host, expected path, expected matching rule).
CASES = [
    ("https://Example.ORG/ES/1", "example.org", "/ES/1", "org/"),
    (
        "https://a.b.example.org/es/?q=/x#y",
        "a.b.example.org",
        "/es/",
        "example.org/es/",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org?to=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("x://com/fr/a\nb", "com", "/fr/a\nb", "com/fr/"),
    ("http://É.com/de/http://x.org/", "É.com", "/de/http://x.org/", "com/de/"),
    ("http://sitcom/de/", "sitcom", "/de/", None),
    ("http://x.net/" + "a/" * 50_000, "x.net", "/" + "a/" * 50_000, None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_pages_df(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls)).selectExpr(
        "*", "1 AS host", "2 AS score"
    )


def make_url(rng: Random, should_block: bool) -> str:
    name = "".join(rng.choices("aeioulmnrst", k=rng.randint(5, 12)))
    if not should_block:
        return f"https://www.{name}.{rng.choice(['test', 'example'])}/{name}/{rng.randint(1, 999)}.html"
    return rng.choice(
        [
            f"https://www.{name}.invalid/{name}/{rng.randint(1, 999)}.html",
            f"https://www.{name}.test/{name}/{rng.randint(1, 999)}.exe",
            f"https://{rng.getrandbits(60):x}.test/{name}.html",
            f"https://www.{name}.test/go.html?"
            + "&".join(f"p{i}=1" for i in range(rng.randint(4, 9))),
        ]
    )


@pytest.fixture(scope="module")
def model(spark) -> url_filter.UrlModel:
    rng = Random(1)
    rows = [(make_url(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(2_000)]
    return url_filter.train(
        table(spark, LABELLED_URL_SCHEMA, [*rows, (None, 0), ("x", None), ("y", 7)]),
        max_urls=800,
    )


def test_applies_longest_matching_rule_or_falls_back_to_model(spark, model):
    classified = collect_sorted(
        url_filter.judge(
            make_pages_df(spark, [url for url, *_ in CASES]), queries.URL_RULES, model
        )
    )
    assert [row[1:4] for row in classified] == [case[1:] for case in CASES]
    for *_, rule, verdict, score in classified:
        assert verdict == queries.URL_RULES.get(
            rule, "block" if score >= 0.5 else "allow"
        )


def test_model_classifies_unseen_hosts(spark, model):
    rng = Random(2)
    urls = [make_url(rng, page_id % 2 == 0) for page_id in range(400)]
    verdicts = collect_sorted(
        url_filter.judge(make_pages_df(spark, urls), {}, model), "page_id", "verdict"
    )
    assert (
        sum((verdict == "block") == (page_id % 2 == 0) for page_id, verdict in verdicts)
        >= 392
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a.test/", 1)], "block")]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, rows, verdict
):
    duplicates_df = table(
        spark, "page_id long, url string", [(None, "http://b.test/")] * 2
    )
    model = url_filter.train(table(spark, LABELLED_URL_SCHEMA, rows))
    assert (
        collect_sorted(url_filter.judge(duplicates_df, {}, model), "page_id", "verdict")
        == [(None, verdict)] * 2
    )
    assert url_filter.judge(duplicates_df.limit(0), {}, model).collect() == []


def test_rejects_rule_with_invalid_verdict(spark, model):
    with pytest.raises(ValueError, match="not maybe"):
        url_filter.judge(make_pages_df(spark, []), {"org/": "maybe"}, model)


def test_entropy_matches_shannon_entropy_of_character_counts(spark):
    texts = ["", "a", "aaaa", "abab", "hello, wörld", "😀😀a"]
    expected = {
        text: -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )
        for text in texts
    }
    assert apply_to_texts(spark, entropy, texts) == pytest.approx(expected)


def test_query_blocks_unwanted_hosts_without_matching_rule(spark, data_root):
    unmatched = (
        queries.classify_urls(spark, f"{data_root}/sf0.1")
        .where("rule IS NULL")
        .toPandas()
    )
    should_block = unmatched.host.str.contains("casino|bets|pills|ads-|spam|adult")
    assert should_block.any() and ((unmatched.verdict == "block") == should_block).all()
