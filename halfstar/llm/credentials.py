"""Regex patterns for passwords, access tokens and private keys, which the sanitiser treats as personal data."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column

# Suffixes of config keys that hold a credential.
_SECRET_KEYWORDS = "token|secret|password|passwd|(?:api|access|secret|private)[_-]?key"
_VALUE_CHAR = "[A-Za-z0-9_+/~.!@#%^*-]"
# Require a digit or a very long run of letters, to avoid matching ``password: required`` or ``token = lexer.next``.
_RANDOM_VALUE_LOOKAHEAD = (
    f"(?={_VALUE_CHAR}{{8}})(?={_VALUE_CHAR}*?(?:[0-9]|[A-Za-z]{{32}}))"
)
_KEYWORD_LOOKBEHIND = f"""(?<=(?i:{_SECRET_KEYWORDS})["']? {{0,3}}[=:] {{0,3}}["']?)"""
_PEM_KEY_LABEL = "[A-Z ]{0,12}PRIVATE KEY-----"

# Maps each pattern to its prefilter substrings, at least one of which must be present for the regex to run. In order:
# an assigned value, an AWS key id, a GitHub token, a JSON Web Token and a PEM block. Each pattern matches only at the
# start of a character run, so the search takes linear time.
_PATTERN_PREFILTERS = {
    f"""(?<=[=: "']){_RANDOM_VALUE_LOOKAHEAD}{_KEYWORD_LOOKBEHIND}{_VALUE_CHAR}++={{0,2}}""": (
        "=",
        ":",
    ),
    r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])": ("AKIA",),
    r"(?<![A-Za-z0-9])gh[opsur]_[A-Za-z0-9]{36,}+": ("_",),
    r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]*+": (".eyJ",),
    rf"-----BEGIN {_PEM_KEY_LABEL}[A-Za-z0-9+/=\s\\]++-----END {_PEM_KEY_LABEL}": (
        "-----END",
    ),
}

CREDENTIAL_PATTERN = "|".join(_PATTERN_PREFILTERS)


def contains_credential(text: Column) -> Column:
    """Check whether ``CREDENTIAL_PATTERN`` matches anywhere. Substring prefilters skip the regex for most texts."""
    return reduce(
        or_,
        (
            reduce(or_, map(text.contains, substrings)) & text.rlike(pattern)
            for pattern, substrings in _PATTERN_PREFILTERS.items()
        ),
    )
