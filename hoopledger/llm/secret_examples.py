"""Synthetic training data for the secret tagger.

Corpora have no labelled secrets, and real ones should not be collected. Instead, random credentials in common formats
and benign hard negatives are injected into corpus passages, which also give the tagger examples of ordinary text.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

type Span = tuple[int, int]

# Config key names for credentials and for non-secret settings.
SECRET_NAMES = """
    password passwd pwd passphrase secret token apikey api_key access_token auth_token client_secret private_key
    secret_key db_password credentials
""".split()
NON_SECRET_NAMES = "name user host port path version timeout color title language region mode author date".split()

# Key-value assignment formats.
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    "{name}: {value}",
    '"{name}": "{value}",',
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
)
# Credentials in authorization headers and connection strings.
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example/app",
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_labeled_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_examples`` texts and their secret spans, inserting up to three snippets between a passage's words."""
    rng = random.Random(seed)
    for index in range(num_examples):
        words = passages[index % len(passages)].split(" ") if passages else []
        segments = [(word, "") for word in words[: rng.choice((2, 8, None))]]
        for _ in range(rng.randint(0, 3)):
            insertion = (
                _generate_secret_snippet(rng)
                if rng.random() < 0.5
                else (_generate_benign_snippet(rng), "")
            )
            segments.insert(rng.randint(0, len(segments)), insertion)

        text, spans = "", []
        for segment, secret in segments:
            if secret:
                start = len(text) + segment.index(secret)
                spans.append((start, start + len(secret)))
            text += segment + " "
        yield text, spans


def _generate_secret_snippet(rng: random.Random) -> tuple[str, str]:
    """Return a random snippet and the synthetic credential it contains."""

    def random_string(
        alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    standalone_secrets = [
        "AKIA" + random_string(string.ascii_uppercase + string.digits, 16),
        random_string(_HEX, 32, 64),
        rng.choice(("ghp_", "sk_live_", "sk-", "glpat-", "AIza"))
        + random_string(_ALPHANUMERIC, 24, 48),
        f"xoxb-{random_string(string.digits, 12)}-{random_string(_ALPHANUMERIC, 24)}",
        f"eyJ{random_string(_ALPHANUMERIC, 20, 40)}.eyJ{random_string(_ALPHANUMERIC, 30, 80)}.{random_string(_ALPHANUMERIC + '-_', 43)}",
        random_string(_ALPHANUMERIC + "+/", 40, 64) + "=" * rng.randint(0, 2),
    ]
    if rng.random() < 0.4:
        value = rng.choice(standalone_secrets)
        return value + rng.choice(("", "", ".", ",")), value

    word = rng.choice((str.lower, str.title))(
        random_string(string.ascii_lowercase, 4, 10)
    )
    user_passwords = [
        word + random_string(string.digits, 1, 4),
        word + rng.choice("!#$@_-") + random_string(_ALPHANUMERIC, 2, 6),
    ]
    value = rng.choice(
        [
            rng.choice(standalone_secrets),
            random_string(_ALPHANUMERIC, 8, 24),
            *user_passwords,
        ]
    )
    name = rng.choice((str.lower, str.lower, str.upper, str.title))(
        rng.choice(SECRET_NAMES)
    )
    return (
        rng.choice(ASSIGNMENT_TEMPLATES + CREDENTIAL_TEMPLATES).format(
            name=name, value=value
        ),
        value,
    )


def _generate_benign_snippet(rng: random.Random) -> str:
    def random_digits(*lengths: int, sep: str = "") -> str:
        return sep.join(
            "".join(rng.choices(string.digits, k=length)) for length in lengths
        )

    word, other_word = rng.sample(NON_SECRET_NAMES, 2)
    value = rng.choice(
        [
            word,
            word + random_digits(rng.randint(1, 4)),
            f"get{word.title()}From{other_word.title()}",
            random_digits(rng.randint(1, 19)),
            random_digits(4, 2, 2, sep="-"),
            random_digits(
                *(rng.randint(1, 3) for _ in range(rng.randint(2, 4))), sep="."
            ),
            f"+1 ({random_digits(3)}) {random_digits(3, 4, sep='-')}",
            f"{word}.{random_digits(2)}@{other_word}{random_digits(1)}.example.com",
            f"https://{word}.example.org/{other_word}/{random_digits(4)}.html",
            f"/usr/share/{word}/{other_word}_{random_digits(2)}.txt",
            "-".join(
                "".join(rng.choices(_HEX, k=length)) for length in (8, 4, 4, 4, 12)
            ),
        ]
    )
    name = rng.choice(SECRET_NAMES)
    mentions = [
        name,
        f"the {name} is",
        f"{name} = None",
        f'{name} = ""',
        f"{name} = ${{{name.upper()}}}",
    ]
    assignment = rng.choice(ASSIGNMENT_TEMPLATES).format(
        name=rng.choice(NON_SECRET_NAMES), value=value
    )
    return rng.choice([value, value, assignment, assignment, rng.choice(mentions)])
