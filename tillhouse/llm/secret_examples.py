"""Synthetic labelled findings for training the secret scanner until a team has its own reviewed findings.

All values are randomly generated at runtime. None is, or ever was, a working credential.
"""

import string
from random import Random
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.secret_features import DICTIONARY, PLACEHOLDER_WORDS, candidates
from tillhouse.sources.inputs import literal_rows

FINDINGS_SCHEMA = (
    "text string, start bigint, end bigint, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_CREDENTIAL_NAMES = (
    "password",
    "passwd",
    "db_password",
    "secret",
    "client_secret",
    "token",
    "authToken",
    "api_key",
    "apiKey",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}"',
    "{}='{}'",
)
_HASH_LABELS = (
    "commit ",
    "revision ",
    "sha256: ",
    "md5=",
    "checksum = ",
    "digest: ",
    "etag: ",
    "request id ",
)
_SENSITIVE_PATHS = (
    ".env",
    "config/prod.yml",
    "deploy/values.yaml",
    "app/settings.py",
    "keys/server.pem",
)
_BENIGN_PATHS = (
    "tests/fixture.json",
    "docs/guide.md",
    "README.md",
    "examples/client.py",
    "packages.lock",
)
_NEUTRAL_PATHS = ("", "web", "notes.txt", "src/main.py", "forum")


def _random_token(
    rng: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_assignment(rng: Random, value: str) -> str:
    name = rng.choice(_CREDENTIAL_NAMES)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name.upper()]), value
    )


def _random_credential(rng: Random) -> str:
    service_key = rng.choice(
        [
            rng.choice(["AKIA", "ASIA"]) + _random_token(rng, _BASE32, 16),
            rng.choice(["ghp_", "glpat-", "sk_live_", "sk-", "AIza"])
            + _random_token(rng, _BASE62, 20, 48),
            f"xoxb-{_random_token(rng, string.digits, 12)}-{_random_token(rng, _BASE62, 24)}",
        ]
    )
    opaque_token = _random_token(
        rng, rng.choice([_HEX, _HEX.upper(), _BASE62, _BASE62 + "+/"]), 12, 64
    )
    password = _random_token(rng, _BASE62 + "!#$%&*", 8, 20)
    pem_boundary = (
        f"-----%s {rng.choice(['', 'RSA ', 'EC ', 'OPENSSH '])}PRIVATE KEY-----"
    )
    variant_weights = {
        service_key: 3,
        _random_assignment(
            rng, rng.choice([service_key, opaque_token, opaque_token, password])
        ): 6,
        f"Authorization: Bearer {opaque_token}": 1,
        f"postgres://app:{password}@db.example/shop": 1,
        "\n".join(
            [
                pem_boundary % "BEGIN",
                _random_token(rng, _BASE62 + "+/", 60, 400),
                pem_boundary % "END",
            ]
        ): 0.5,
    }
    return rng.choices(list(variant_weights), list(variant_weights.values()))[0]


def _random_non_secret(rng: Random) -> str:
    words = rng.choices(DICTIONARY, k=rng.randint(2, 4))
    placeholder = rng.choice(
        [
            "_".join([rng.choice(PLACEHOLDER_WORDS), *words]),
            f"${{{'_'.join(words).upper()}}}",
            f"<{'-'.join(words)}>",
            f"[{words[0].upper()}]",
            f"{'.'.join(words)}()",
            words[0],
            rng.choice("x*0X") * rng.randint(6, 40),
            rng.choice([string.digits * 2, string.ascii_lowercase])[
                : rng.randint(8, 20)
            ],
            f"AKIA{_random_token(rng, _BASE32, 9)}EXAMPLE",
        ]
    )
    variant_weights = {
        _random_assignment(rng, placeholder): 5,
        rng.choice([*_HASH_LABELS, "", ""])
        + _random_token(rng, _HEX, rng.choice([16, 32, 40, 64])): 3,
        str(UUID(int=rng.getrandbits(128), version=4)): 1,
        _random_token(
            rng, rng.choice([string.digits, string.digits * 2 + "-"]), 16, 24
        ): 1,
        "".join(map(str.title, words)) + str(rng.randint(1, 512)): 1,
        rng.choice("/-_").join([*words, str(rng.randint(1, 2030))]): 1,
        _random_token(rng, string.ascii_lowercase, 15, 30)
        + str(rng.randint(0, 99)): 0.5,
    }
    return rng.choices(list(variant_weights), list(variant_weights.values()))[0]


def _random_filler_text(rng: Random) -> str:
    words = [
        _random_token(rng, string.ascii_lowercase, 1, 10)
        for _ in range(rng.randint(0, 4))
    ]
    return " ".join(
        rng.choice(DICTIONARY) if rng.random() < 0.1 else word for word in words
    )


def generate_training_findings(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` findings: common credentials and similar-looking hashes, IDs, names and placeholders."""
    rng, rows = Random(seed), []
    while len(rows) < count:
        is_secret = rng.random() < 0.5
        text = f"{_random_filler_text(rng)} {_random_credential(rng) if is_secret else _random_non_secret(rng)} {_random_filler_text(rng)}"
        likely_paths, unlikely_paths = (
            (_SENSITIVE_PATHS, _BENIGN_PATHS)
            if is_secret
            else (_BENIGN_PATHS, _SENSITIVE_PATHS)
        )
        path = rng.choice(
            rng.choices([likely_paths, unlikely_paths, _NEUTRAL_PATHS], [3, 1, 6])[0]
        )
        rows += [(text, start, end, path, is_secret) for start, end in candidates(text)]
    return literal_rows(spark, rows, FINDINGS_SCHEMA)
