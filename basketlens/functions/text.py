"""String expressions for codes, names and descriptions. All operate on Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def ends_in_digit(text: Column | str) -> Column:
    """Check whether the last character is an ASCII digit."""
    return F.substring(text, -1, 1).between("0", "9")


def normalize_word(text: Column | str, dropped_characters: str) -> Column:
    """Trim leading and trailing whitespace, then remove the given characters."""
    return F.translate(F.btrim(text, F.lit(WHITE_SPACE)), dropped_characters, "")


def common_prefix(first: Column, second: Column) -> Column:
    """Return the longest common prefix of two strings."""
    lengths = F.sequence(F.lit(0), F.length(first))
    matching_lengths = F.filter(
        lengths, lambda n: F.left(first, n) == F.left(second, n)
    )
    return F.left(first, F.array_max(matching_lengths))


def suffixes(text: Column) -> Column:
    """Return all suffixes, from the empty string to the full string."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda n: F.right(text, n))
