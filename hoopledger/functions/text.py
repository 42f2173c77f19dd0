"""Parse dates, minutes and matchups from raw source strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    substring,
    substring_index,
    translate,
    when,
)

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_DATE = r"\A[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_game_date(text: Column) -> Column:
    """Parse a date in the exact format ``OCT 22, 2024``, case-insensitively; return null for anything else.

    The date is assembled from its parts, so the result does not depend on the session's time parser policy.
    """
    # ``upper`` would make every executor build Unicode case tables, which takes seconds.
    month = find_in_set(
        translate(substring(text, 1, 3), ascii_lowercase, ascii_uppercase), lit(_MONTHS)
    )
    day = substring_index(substring(text, 5, 2), ",", 1)
    year = substring(text, -4, 4)
    return when(text.rlike(_DATE), concat_ws("-", year, month, day).try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; return null for values like ``34:12`` or ``DNP``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def own_code(matchup: Column | str) -> Column:
    """Extract the player's team abbreviation: the text before the matchup's first space, without trimming."""
    return substring_index(matchup, " ", 1)


def opponent_code(matchup: Column | str) -> Column:
    """Extract the opponent's abbreviation: the text after the matchup's last space, without trimming."""
    return substring_index(matchup, " ", -1)


def venue(matchup: Column) -> Column:
    """Return ``home`` for ``TEAM vs. OPP``, ``away`` for ``TEAM @ OPP``, otherwise ``unknown``."""
    return (
        when(matchup.contains(" vs. "), "home")
        .when(matchup.contains(" @ "), "away")
        .otherwise("unknown")
    )


def home_sign(matchup: Column) -> Column:
    """Encode the venue as a numeric model feature: 1 for home, -1 for away and 0 for unknown."""
    game_venue = venue(matchup)
    return when(game_venue == "home", 1).when(game_venue == "away", -1).otherwise(0)
