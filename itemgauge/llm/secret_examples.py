"""Synthetic labelled findings to bootstrap the secret filter when no reviewed findings exist yet.

Every value is generated from a hash of its row number. None is, or ever was, a real credential.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.functions.columns import constant_array
from itemgauge.llm.secret_features import DICTIONARY, ISSUER_PREFIXES

_HEX = string.digits + "abcdef"
_BASE62 = string.digits + string.ascii_letters

# Text that precedes a credential, a non-secret random value, and any kind of value, respectively.
_CREDENTIAL_PREFIXES = (
    'api_key = "',
    "password: ",
    "SECRET_ACCESS_KEY=",
    '"client_secret": "',
    "Authorization: Bearer ",
    "log in with the token ",
    "authToken = '",
    "https://host/path?access_token=",
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "ETag: ",
    "request_id=",
    "the MD5 hash is ",
)
_PLAIN_PREFIXES = (
    "",
    "and then use ",
    "name = ",
    "Note: ",
    "see ",
    "value: ",
    "import ",
)
_SUFFIXES = ("", '"\n', " and so on", ";\n", " # production", "',")
_PATHS = (
    "",
    "",
    "web",
    "src/app.py",
    "deploy/.env",
    "config/settings.yaml",
    "docs/guide.md",
)
_SAMPLE_PATHS = ("tests/fixtures.py", "examples/demo.js", "mocks/server.go")
_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "INSERT_TOKEN_HERE",
    "example-secret-value-1",
    "00000000000000000000000000000000",
    "${DATABASE_PASSWORD}",
    "************",
)


def generate_synthetic_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    length = _random_int("length", 49) + 16
    digest_length = _random_choice("digest", ("32", "40", "64")).cast("int")
    random_value = F.get(
        F.array(
            _random_text(_HEX, digest_length),
            _random_text(_HEX.upper(), digest_length),
            _random_text(_BASE62, length),
            _random_text(_BASE62 + "+/", length),
        ),
        _random_int("alphabet", 4),
    )
    issuer_token = F.concat(
        _random_choice("issuer", ISSUER_PREFIXES), _random_text(_BASE62, length)
    )
    password = _random_text(_BASE62 + "!#%&*@", _random_int("length", 13) + 8)
    words = [_random_choice(f"word {i}", DICTIONARY) for i in range(3)]
    identifier = F.get(
        F.array(
            F.concat_ws("_", *words),
            F.concat_ws(".", *words),
            F.concat_ws("/", *words, _random_int("version", 2030)),
            F.concat(*map(F.initcap, words), _random_int("version", 100)),
            F.concat(*words[:2]),
        ),
        _random_int("style", 5),
    )
    credential_prefix, digest_prefix, plain_prefix = (
        _random_choice("lead", prefixes)
        for prefixes in (_CREDENTIAL_PREFIXES, _DIGEST_PREFIXES, _PLAIN_PREFIXES)
    )
    mixed_prefix = F.when(_random_int("where", 2) == 0, credential_prefix).otherwise(
        plain_prefix
    )
    default_path = _random_choice("path", _PATHS)

    def build_finding(
        is_secret: bool, value: Column, before: Column, path: Column = default_path
    ) -> Column:
        fields = {
            "value": value,
            "before": before,
            "after": _random_choice("tail", _SUFFIXES),
            "path": path,
        }
        aliased = (column.alias(field) for field, column in fields.items())
        return F.struct(*aliased, F.lit(is_secret).alias("is_secret"))

    value_columns = {
        "random": random_value,
        "issued": issuer_token,
        "password": password,
        "name": identifier,
    }
    random_value, issuer_token, password, identifier = map(F.col, value_columns)
    templates = [
        build_finding(True, random_value, credential_prefix),
        build_finding(True, random_value, credential_prefix),
        build_finding(True, issuer_token, mixed_prefix),
        build_finding(True, password, credential_prefix),
        build_finding(False, random_value, digest_prefix),
        build_finding(False, random_value, plain_prefix),
        build_finding(
            False,
            random_value,
            credential_prefix,
            _random_choice("path", _SAMPLE_PATHS),
        ),
        build_finding(False, identifier, mixed_prefix),
        build_finding(
            False, _random_choice("placeholder", _PLACEHOLDERS), credential_prefix
        ),
    ]
    df = spark.range(0, count, 1, 2).withColumns(value_columns)
    return df.select(
        F.inline(
            F.slice(F.array(*templates), _random_int("kind", len(templates)) + 1, 1)
        )
    )


def _random_int(salt: str | Column, upper_bound: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), upper_bound).cast("int")


def _random_choice(salt: str, options: Sequence[str]) -> Column:
    return F.get(constant_array(options, "string"), _random_int(salt, len(options)))


def _random_text(alphabet: str, length: Column) -> Column:
    def random_char(position: Column) -> Column:
        return F.substr(
            F.lit(alphabet), _random_int(position, len(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), length), random_char), "")
