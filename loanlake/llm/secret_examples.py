"""Synthetic labelled findings for training the secret scanner until a team has reviewed findings of its own.

Real credentials cannot be shipped, so every value comes from a seeded random generator. Values are inserted into line
templates typical of secrets and false positives, then extracted with the scanner's own patterns.
"""

import base64
import uuid
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanlake.llm.secret_scan import DICTIONARY, iter_candidates
from loanlake.llm.stop_words import STOP_WORDS

_SECRET_NAMES = "token api_key apiKey secret client_secret password db_password pwd access_token auth".split()
_NON_SECRET_NAMES = (
    "cache_key public_key key_id token_hash key_fingerprint auth_request_id".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    '"{}": "{}",',
    "{}: {}",
    "{}={}",
    "export {}={}",
    '{} := "{}"',
)
_DIGEST_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    '"integrity": "{}"',
    "ETag: {}",
    "request id {}",
    "{}",
)
_CODE_PATHS = (
    "",
    "",
    "crawl",
    "src/app.py",
    ".env",
    "config/settings.yml",
    "deploy/main.tf",
    "notes.txt",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_login.py",
    "examples/client.js",
    "package-lock.json",
)


def build_synthetic_findings(
    spark: SparkSession, lines: int = 5_000, seed: int = 1
) -> DataFrame:
    """Generate ``lines`` synthetic lines and return their candidates, each with a ``path`` and a ``label``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(_generate_findings(Random(seed), lines)))
    )


def _generate_findings(rng: Random, lines: int) -> Iterator[dict]:
    for _ in range(lines):
        is_secret = rng.random() < 0.45
        value, line = (
            _generate_secret(rng) if is_secret else _generate_false_positive(rng)
        )
        text = f"{_random_prose(rng)} {line} {_random_prose(rng)}"
        if rng.random() < 0.08:
            value, text = value.upper(), text.upper()
        path = rng.choice(
            _SAMPLE_PATHS if rng.random() < (0.1 if is_secret else 0.3) else _CODE_PATHS
        )
        for candidate in iter_candidates(text):
            matches_value = candidate["value"] in value or value in candidate["value"]
            yield candidate | {"path": path, "label": int(is_secret and matches_value)}


def _generate_secret(rng: Random) -> tuple[str, str]:
    """Return a synthetic credential and a line containing it."""
    match rng.randrange(10):
        case 0:
            prefix = rng.choice(
                ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "npm_")
            )
            value = prefix + _random_string(rng, ascii_letters + digits, 24, 48)
        case 1:
            value = "AKIA" + _random_string(rng, ascii_uppercase + digits, 16, 16)
        case 2 if rng.random() < 0.5:
            value = "eyJ" + ".".join(
                _random_string(rng, ascii_letters + digits, 20, 80) for _ in range(3)
            )
        case 2:
            body = base64.encodebytes(rng.randbytes(rng.randint(48, 1200))).decode()
            value = f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----"
        case 3 | 4:
            return _generate_usage_line(
                rng, _random_string(rng, ascii_letters + digits + "!#%*", 8, 20)
            )
        case _:
            return _generate_usage_line(rng, _random_token(rng))
    return (
        (value, value)
        if rng.random() < 0.5
        else _generate_assignment(rng, _SECRET_NAMES, value)
    )


def _generate_false_positive(rng: Random) -> tuple[str, str]:
    """Return a non-secret value that may match the credential patterns, and a line containing it."""
    words = [
        word for word in rng.choices(DICTIONARY, k=rng.randint(2, 8)) if word.isalpha()
    ] or ["placeholder"]
    match rng.randrange(8):
        case 0 | 1:
            value = rng.choice(
                (_random_token(rng), str(uuid.UUID(int=rng.getrandbits(128))))
            )
            return value, rng.choice(_DIGEST_TEMPLATES).format(value)
        case 2:
            return _generate_assignment(rng, _NON_SECRET_NAMES, _random_token(rng))
        case 3:
            name = "_".join(words[:3])
            placeholders = (
                f"${{{name.upper()}}}",
                f"<{name}>",
                f"your_{name}_here",
                f"config.{name}",
                f"get_{name}()",
                name,
            )
            return _generate_usage_line(rng, rng.choice(placeholders))
        case 4:
            filler = rng.choice(("x", "X", "*", "0", "1234567890", "abcdef")) * 40
            value = rng.choice(("", "", "ghp_", "sk-")) + filler[: rng.randint(6, 40)]
            return (
                (value, value)
                if rng.random() < 0.3
                else _generate_usage_line(rng, value)
            )
        case 5:
            value = rng.choice(
                (
                    "_".join(words),
                    "-".join(words),
                    "/".join(words),
                    "".join(map(str.title, words)),
                )
            )
            return value, value
        case 6:
            value = rng.choice((str.lower, str.title))(_random_word(rng, 3, 6))
            return _generate_assignment(
                rng,
                ("author", "keyword", "passage", "key", "tokenizer", "secretary"),
                value,
            )
        case _:
            value = rng.choice((str.lower, str.title))(_random_word(rng, 10, 20))
            return value, value


def _generate_usage_line(rng: Random, value: str) -> tuple[str, str]:
    if rng.random() < 0.8:
        return _generate_assignment(rng, _SECRET_NAMES, value)
    return value, rng.choice(
        ("Authorization: Bearer {}", "postgres://app:{}@host.invalid/main")
    ).format(value)


def _generate_assignment(rng: Random, names, value: str) -> tuple[str, str]:
    name = rng.choice((str, str, str.upper))(rng.choice(names))
    return value, rng.choice(_ASSIGNMENT_TEMPLATES).format(name, value)


def _random_token(rng: Random) -> str:
    raw = rng.randbytes(rng.choice((12, 16, 20, 24, 32, 48)))
    return rng.choice(
        (
            raw.hex(),
            base64.b64encode(raw).decode(),
            _random_string(rng, ascii_letters + digits, 20, 48),
        )
    )


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: Random, min_syllables: int, max_syllables: int) -> str:
    onsets = (*"bcdfghklmnprstvwz", "ch", "st", "th", "tr", "nd", "sch")
    return "".join(
        rng.choice(onsets) + rng.choice("aeeiou")
        for _ in range(rng.randint(min_syllables, max_syllables))
    )


def _random_prose(rng: Random) -> str:
    words = rng.choices(sorted(STOP_WORDS), k=4) + [
        _random_word(rng, 1, 4) for _ in range(8)
    ]
    return " ".join(rng.sample(words, rng.choice((0, 0, 3, 12))))
