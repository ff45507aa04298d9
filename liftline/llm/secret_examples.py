"""Synthetic labelled findings for training the secret scanner until a team has its own triaged findings.

All values come from a seeded random generator and mimic either a real credential format or a
common scanner false positive.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liftline.llm.secret_scan import (
    CODE_WORDS,
    MASK,
    SecretModel,
    build_corpus_dictionary,
    train,
)

_CREDENTIAL_NAMES = [
    "password",
    "passwd",
    "db_password",
    "secret",
    "client_secret",
    "token",
    "api_key",
    "access_key",
]
_IDENTIFIER_NAMES = [
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "request_id",
]
_PLAIN_NAMES = [
    "name",
    "title",
    "class",
    "status",
    "note",
    "author",
    "phone",
    "date",
    "email",
    "ref",
]
_ASSIGNMENT_SEPARATORS = ["=", " = ", ": ", '="', ' = "', '": "', "='"]
_QUOTED_ASSIGNMENT_SEPARATORS = [
    sep for sep in _ASSIGNMENT_SEPARATORS if sep[-1] in "\"'"
]
_PROSE_SEPARATORS = [" ", "\t", " is "]
_PLACEHOLDERS = [
    "your_api_key_here",
    "<insert-your-token>",
    "${DATABASE_PASSWORD}",
    "changeme",
    "[REDACTED]",
    "xxxxxxxxxxxxxxxxxxxx",
    "************",
    "0000000000000000",
    "example-secret-value",
    MASK,
]
_NEUTRAL_PATHS = ["", "web", "forum", "src/client.py", "notes/setup.txt"]
_SETTINGS_PATHS = [".env", "deploy/settings.yaml", "config/app.properties"]
_SAMPLE_PATHS = ["README.md", "docs/guide.md", "tests/fixtures.py"]
_HEXADECIMAL = string.digits + "abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits


def train_baseline_model(documents: DataFrame) -> SecretModel:
    """Train a secret detection model on synthetic findings, using a dictionary built from ``documents``."""
    dictionary = build_corpus_dictionary(documents)
    return train(
        generate_synthetic_findings(documents.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = (),
    rows_per_kind: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Generate findings for ``secret_scan.train``. Long non-secret words are concatenated ``dictionary`` words."""
    generator = _FindingGenerator([*dictionary, *CODE_WORDS], seed)
    findings = [
        finding
        for _ in range(rows_per_kind)
        for finding in generator.one_of_each_kind()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(findings))


class _FindingGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._prose = words
        self._random = random.Random(seed)

    def one_of_each_kind(self) -> Iterator[dict]:
        paths = [*_NEUTRAL_PATHS * 4, *_SETTINGS_PATHS, *_SAMPLE_PATHS]
        for is_secret, examples in (
            (True, self._secrets()),
            (False, self._look_alikes()),
        ):
            for prefix, candidate in examples:
                yield {
                    "candidate": candidate,
                    "before": f"{self._random.choice(self._prose)} {prefix}",
                    "after": f" {self._random.choice(self._prose)}",
                    "path": self._random.choice(
                        paths + (_SETTINGS_PATHS if is_secret else _SAMPLE_PATHS)
                    ),
                    "is_secret": is_secret,
                }

    def _secrets(self) -> list[tuple[str, str]]:
        choice = self._random.choice
        credential_prefix = self._assignment(_CREDENTIAL_NAMES)
        optional_prefix = choice(["", "", credential_prefix])
        prose_prefix = self._assignment(_CREDENTIAL_NAMES, _PROSE_SEPARATORS)
        quoted_prefix = self._assignment(
            _CREDENTIAL_NAMES, _QUOTED_ASSIGNMENT_SEPARATORS
        )
        return [
            (
                optional_prefix,
                "AKIA"
                + self._characters(string.ascii_uppercase + string.digits, 16, 16),
            ),
            # Add letter-only keys explicitly: they occur too rarely by chance for the trees to learn them.
            (
                optional_prefix,
                "AKIA" + self._characters(string.ascii_uppercase, 16, 16),
            ),
            (credential_prefix, self._characters(string.ascii_letters, 12, 32)),
            (
                optional_prefix,
                choice(["ghp_", "glpat-", "xoxb-", "sk_live_", "AIza"])
                + self._characters(_ALPHANUMERIC, 20, 60),
            ),
            (
                optional_prefix,
                f"-----BEGIN PRIVATE KEY-----\n{self._characters(_ALPHANUMERIC, 64, 400)}",
            ),
            (credential_prefix, self._digest()),
            (credential_prefix, self._characters(_ALPHANUMERIC + "+/", 16, 64)),
            (credential_prefix, self._characters(_ALPHANUMERIC + "!#$%@", 8, 16)),
            (
                credential_prefix,
                choice(self._prose).title()
                + self._characters(string.digits, 4, 6)
                + choice("!#x"),
            ),
            ("Authorization: Bearer ", self._characters(_ALPHANUMERIC, 24, 64)),
            (quoted_prefix, self._characters(_ALPHANUMERIC + "!#$%@&,;:= ", 8, 32)),
            (prose_prefix, self._characters(_ALPHANUMERIC + "!#$%@", 8, 16)),
        ]

    def _look_alikes(self) -> list[tuple[str, str]]:
        choice = self._random.choice
        credential_prefix = self._assignment(_CREDENTIAL_NAMES)
        optional_prefix = choice(["", "", credential_prefix])
        plain_prefix = choice(["", "", self._assignment(_PLAIN_NAMES)])
        identifier_prefix = choice(
            [self._assignment(_IDENTIFIER_NAMES), choice(_IDENTIFIER_NAMES) + " ", ""]
        )
        compound_word = "".join(self._random.choices(self._prose, k=8))
        code_words = self._random.choices(CODE_WORDS, k=4)
        prose_prefix = self._assignment(_CREDENTIAL_NAMES, _PROSE_SEPARATORS)
        quoted_prefix = self._assignment(
            [*_CREDENTIAL_NAMES, *_PLAIN_NAMES], _QUOTED_ASSIGNMENT_SEPARATORS
        )
        # A full URL is not a secret; its query parameters are classified individually.
        query_value = choice([self._digest(), self._characters(_ALPHANUMERIC, 8, 64)])
        url = f"https://{code_words[0]}.org/{code_words[1]}?{code_words[2]}={query_value}&{code_words[3]}=1"
        return [
            (
                plain_prefix,
                self._any_case(compound_word[: self._random.randint(16, 36)]),
            ),
            ("", compound_word[: self._random.randint(16, 24)].title()),
            (
                choice([plain_prefix, credential_prefix]),
                compound_word[: self._random.randint(8, 14)],
            ),
            (identifier_prefix, self._digest()),
            (
                identifier_prefix,
                "-".join(
                    self._characters(_HEXADECIMAL, n, n) for n in (8, 4, 4, 4, 12)
                ),
            ),
            (plain_prefix, self._characters(string.digits, 10, 20)),
            (optional_prefix, self._any_case("_".join(code_words))),
            (
                optional_prefix,
                code_words[0]
                + choice(["", "."])
                + "".join(map(str.title, code_words[1:])),
            ),
            (
                plain_prefix,
                choice("/-").join(
                    [*code_words[:3], self._characters(string.digits, 1, 4)]
                ),
            ),
            (credential_prefix, choice(_PLACEHOLDERS)),
            (
                prose_prefix,
                compound_word[: self._random.randint(8, 14)] + choice(["", "", "."]),
            ),
            # Include out-of-vocabulary words, since the dictionary lacks most words from other languages.
            (prose_prefix, self._unknown_word() + choice(["", "", "."])),
            (
                quoted_prefix,
                choice([" ", ", "]).join(
                    self._random.choices(self._prose, k=self._random.randint(3, 12))
                ),
            ),
            (self._assignment(_PLAIN_NAMES, _QUOTED_ASSIGNMENT_SEPARATORS), url),
        ]

    def _assignment(
        self, names: Sequence[str], separators: Sequence[str] = _ASSIGNMENT_SEPARATORS
    ) -> str:
        return self._any_case(self._random.choice(names)) + self._random.choice(
            separators
        )

    def _unknown_word(self) -> str:
        syllables = range(self._random.randint(4, 5))
        return "".join(
            self._characters("bcdfghlmnprstv", 1, 2) + self._random.choice("aeiou")
            for _ in syllables
        )

    def _digest(self) -> str:
        length = self._random.choice([16, 20, 24, 32, 40, 64])
        return self._any_case(self._characters(_HEXADECIMAL, length, length))

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _any_case(self, text: str) -> str:
        return text.upper() if self._random.random() < 0.25 else text
