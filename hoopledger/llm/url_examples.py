"""A starter dataset of labelled URLs, for users who have no training data yet.

The URLs are synthetic. Both classes are generated from the same templates and differ only in vocabulary.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from hoopledger.sources.files import create_report_df

# Words typical of gambling, adult, pharmacy, advertising, fraud and piracy sites.
BLOCKED_WORDS = """
    casino poker slots jackpot roulette bets betting lottery adult porn xxx escort camgirls nude pills viagra cialis
    steroids ads adserver popup clicktrack banner affiliate spam linkfarm backlinks payday getrich giveaway replica
    warez keygen cracked torrent
""".split()

# Words typical of benign sites and their paths.
BENIGN_WORDS = """
    news daily journal science health library museum school university research garden recipes travel weather music
    history sports city council market books docs developer forum community wiki photo design energy family local
    world open review guide garage nature ocean roads downloads threads alphabets hills better best free online
    about articles archive blog category help posts products search story topics
""".split()

_HOST_PREFIXES = ("", "www.", "m.", "blog.", "shop.")
_HOST_SUFFIXES = (".example.com", ".example.net", ".example.org", ".example", ".test")
_LANGUAGES = ("", "/en", "/de", "/es", "/fr")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_training_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked``. A quarter of the URLs have a blocked word in their host or path."""
    rng = random.Random(seed)
    labels = (i % 4 == 0 for i in range(rows))
    return create_report_df(
        spark,
        ((_generate_url(rng, blocked), blocked) for blocked in labels),
        "url string, blocked boolean",
    )


def _generate_url(rng: random.Random, blocked: bool) -> str:
    def sample_benign_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(BENIGN_WORDS) if rng.random() < 0.7 else random_word

    host_words, path_words = (
        [sample_benign_word() for _ in range(count)]
        for count in (rng.randint(1, 2), rng.randint(0, 2))
    )
    if blocked:
        target_words = path_words if path_words and rng.random() < 0.4 else host_words
        target_words[rng.randrange(len(target_words))] = rng.choice(BLOCKED_WORDS)
    host = (
        rng.choice(_HOST_PREFIXES)
        + rng.choice(("-", "")).join(host_words)
        + rng.choice(_HOST_SUFFIXES)
    )
    path = "/".join([rng.choice(_LANGUAGES), *path_words, str(rng.randrange(10_000))])
    return f"https://{host}{path}{rng.choice(_PATH_SUFFIXES)}"
