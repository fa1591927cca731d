"""Small test corpora. All texts are synthetic, including the malformed and offensive ones."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.rows import table

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
INSULTS = ("dunderhead", "nincompoop", "blockhead")

# Names that collide with the operators' internal columns.
CLASHING_NAMES = "key doc score text_hash node kept spans masked features ids block count _piece _key_hash a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces  ",
    "Line one.\r\n\r\nLine TWO's end,\n",
    "École ÉCOLE straße İstanbul \u212a × ÷ café, naïve!",
    "no-break\u00a0  space\u2003 wide\u3000 \u0085 next",
    "日本語のテキスト 😀 emoji👍🏽 \U0010ffff",
    "nul\x00byte \ufeffmark ▁marker▁▁ <s> </s> <unk> a<|endoftext|>b",
    "12 3.5 x2 it's we'll 'quoted'",
]


def make_prose(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = Random(seed), []
    for _ in range(num_words):
        synthetic = "".join(
            rng.choices(
                ("ka", "lo", "mi", "ren", "sto", "vu", "za", "pe"), k=rng.randint(2, 5)
            )
        )
        word = (
            rng.choice(("the", "of", "is", "a", "and"))
            if rng.random() < 0.3
            else synthetic
        )
        words.append(word + ("." if rng.random() < 0.1 else ""))
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering edge-case and very long texts, duplicates, one id with two texts, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(60_000, seed=1),
        "z" * 20_000,
        "again " * 5_000,
    ]
    duplicate = (-1, make_prose(30, seed=2))
    shared_id_rows = [(-2, make_prose(20, seed=3)), (-2, make_prose(20, seed=4))]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        *shared_id_rows,
        (None, make_prose(25, seed=5)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, adding standard metadata and name-collision columns."""
    docs = table(spark, "doc_id long, text string", rows).repartition(3)
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return docs.withColumns(
        metadata_columns | {name: lit(name) for name in CLASHING_NAMES}
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def reference_cluster_ids(
    ids: list[int | None], sets: list[set], threshold_pct: int
) -> list[int | None]:
    """Return the minimum id in each set's connected component, using brute-force pairwise Jaccard similarity."""
    clusters = [{index} for index in range(len(sets))]
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                left
                and clusters[i] is not clusters[j]
                and 100 * len(left & right) >= threshold_pct * len(left | right)
            ):
                merged = clusters[i] | clusters[j]
                for index in merged:
                    clusters[index] = merged
    return [
        min((ids[index] for index in cluster if ids[index] is not None), default=None)
        for cluster in clusters
    ]
