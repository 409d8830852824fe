"""Synthetic credentials and benign look-alikes for training the secret tagger. None of the credentials are real."""

import string
from random import Random
from typing import NamedTuple
from uuid import UUID

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Publicly documented token formats, as (prefix, alphabet, min length, max length).
TOKEN_FORMATS = (
    ("AKIA", _BASE32, 16, 16),
    ("AIza", _BASE62 + "_-", 35, 35),
    ("ghp_", _BASE62, 36, 36),
    ("glpat-", _BASE62, 20, 20),
    ("npm_", _BASE62, 36, 36),
    ("sk-", _BASE62, 32, 48),
    ("sk_live_", _BASE62, 24, 32),
    ("xoxb-", _BASE62 + "-", 40, 50),
    ("eyJ", _BASE62 + "_-.", 60, 140),
    ("", _BASE62 + "+/", 32, 64),
    ("", _BASE62, 24, 48),
    ("", _HEX, 32, 64),
)
# Config keys that hold credentials, and keys that do not.
SECRET_KEYS = "access_key api_key apiKey auth client_secret credential db_pass passphrase passwd password pwd secret token"
NON_SECRET_KEYS = "color encoding file format host id label mode model name path port region size timeout type user version"
# Templates for key-value assignments and for other contexts in which credentials appear.
ASSIGNMENT_TEMPLATES = (
    "{key}={}",
    "{key} = {}",
    '{key} = "{}"',
    "{key}='{}'",
    "{key}: {}",
    '"{key}": "{}",',
    "--{key} {}",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "the password is {}",
    "db://admin:{}@host.example.org/main",
)
# Prose and code that mention credentials without containing one.
BENIGN_MENTIONS = (
    "password",
    "the password is",
    "token",
    "a secret",
    "api key",
    "password:",
    "token = None",
    "pwd=${PWD}",
)


class Example(NamedTuple):
    """A credential and its surrounding text. `secret` is empty for negative examples."""

    before: str
    secret: str = ""
    after: str = ""


def random_secret(random: Random) -> Example:
    """Generate a positive example: a token of a known format, alone or in context, or a password in context."""
    prefix, alphabet, min_length, max_length = random.choice(TOKEN_FORMATS)
    token = (
        prefix
        + _random_string(random, alphabet, min_length - 1, max_length - 1)
        + random.choice("234567")
    )
    if random.random() < 0.4:
        return Example("", token, random.choice(["", "", ".", ","]))
    passwords = (
        _random_string(random, _BASE62, 7, 20) + random.choice(string.digits),
        _random_string(random, _HEX, 12, 24),
        _random_word(random).capitalize()
        + random.choice(["", "_", "!", "#", "-"])
        + _random_string(random, string.digits, 1, 4),
        _random_word(random) + _random_string(random, string.digits, 1, 4),
    )
    template = (
        random.choice(SECRET_TEMPLATES)
        if random.random() < 0.25
        else _random_assignment(random, SECRET_KEYS)
    )
    before, after = template.split("{}")
    return Example(before, random.choice([token, *passwords]), after)


def random_look_alike(random: Random) -> Example:
    """Generate a negative example whose digits, punctuation or keywords make it resemble a credential."""

    def digits(min_length: int, max_length: int | None = None) -> str:
        return _random_string(
            random, string.digits, min_length, max_length or min_length
        )

    words = [_random_word(random) for _ in range(4)]
    values = (
        str(UUID(int=random.getrandbits(128))),
        f"https://{words[0]}.example.org/{words[1]}/{digits(1, 6)}",
        f"{words[0]}.{digits(1, 3)}@{words[1]}{digits(0, 2)}.example.com",
        f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
        ".".join(digits(1, 3) for _ in range(random.randint(2, 4))),
        digits(1, 19),
        f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}",
        words[0]
        + "".join(map(str.capitalize, words[1 : random.randint(2, 4)]))
        + digits(0, 2),
        random.choice("/_-.").join(words[: random.randint(2, 4)]),
        "".join(words[: random.randint(1, 4)]),
        "".join(words[: random.randint(1, 4)]).upper(),
        f"{words[0][:3].upper()}-{words[1][:2].upper()} {digits(1)}.{digits(1)}",
        words[0][: random.randint(1, 8)]
        + digits(1, 4)
        + random.choice(["", f"_{digits(1, 2)}", words[1]]),
    )
    value = random.choice(values)
    return Example(
        random.choice(
            [value] * 4
            + [
                _random_assignment(random, NON_SECRET_KEYS).replace("{}", value),
                random.choice(BENIGN_MENTIONS),
            ]
        )
    )


def _random_assignment(random: Random, keys: str) -> str:
    key = random.choice(["", "", f"{_random_word(random)}_"]) + random.choice(
        keys.split()
    )
    return random.choice(ASSIGNMENT_TEMPLATES).replace(
        "{key}", random.choice([key, key, key.upper()])
    )


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_word(random: Random) -> str:
    return _random_string(random, string.ascii_lowercase, 3, 8)
