"""Fuzzy matching of person names that tolerates accents, spacing and typos."""

import json
import unicodedata
from itertools import combinations, pairwise, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    from_json,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

# Maps each accented letter in the Latin Unicode blocks to its NFD base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if len(unicodedata.normalize("NFD", letter)) > 1
}
_NICKNAME_OR_SUFFIX = r'"[^"]*"|\s(?:jr|sr)\.?\s*\z'
# Number of segments a name is split into. A typical name has one letter per segment.
_PARTS = 16


def simplified(name: Column) -> Column:
    """Normalize a name to lowercase letters without accents, nickname, suffix or doubled letters."""
    stripped = regexp_replace(lower(name), _NICKNAME_OR_SUFFIX, "")
    unaccented = translate(
        stripped, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(regexp_replace(unaccented, r"\P{L}", ""), r"(.)\1++", "$1")


def extract_forename_and_surname(name: Column | str) -> Column:
    """Return the first and last words of a name as an array."""
    return array([substring_index(trim(name), " ", index) for index in (1, -1)])


def spelling_keys(name: Column, two_slips: bool = False) -> Column:
    """Return blocking keys for fuzzy matching, each a hash of the name with two segments omitted.

    Only similar names share a key. Names one typo apart (an insertion, deletion, substitution or
    adjacent transposition) always do. With ``two_slips``, so do names that are any two edits
    apart, at the cost of many more keys.
    """
    if two_slips:
        variants = product(combinations(range(_PARTS), 2), product((0, 1), repeat=2))
    else:
        variants = product(pairwise(range(_PARTS)), [(0, 0), (1, 0)])
    variants_json = lit(
        json.dumps([segments + extras for segments, extras in variants])
    )

    def build_key(variant: Column) -> Column:
        # Either omitted segment may hold an extra letter, which is ignored when computing offsets.
        first, second, first_extra, second_extra = (variant[i] for i in range(4))
        base_length = length(name) - first_extra - second_extra

        def offset_of(segment: Column) -> Column:
            return (segment * greatest(base_length, lit(_PARTS)) / _PARTS).cast("int")

        prefix = left(name, offset_of(first))
        middle = substr(
            name,
            offset_of(first + 1) + first_extra + 1,
            offset_of(second) - offset_of(first + 1),
        )
        suffix = substr(name, offset_of(second + 1) + first_extra + second_extra + 1)
        return xxhash64(base_length, first, second, prefix, middle, suffix)

    return array_distinct(
        transform(from_json(variants_json, "array<array<int>>"), build_key)
    )


def capped_edit_distance(name: Column, other: Column, max_distance: int) -> Column:
    """Return the Levenshtein distance between two names, capped at ``max_distance``."""
    over_threshold = lit(-1)
    distance = coalesce(
        nullif(levenshtein(name, other, max_distance), over_threshold),
        lit(max_distance),
    )
    return when(name == other, 0).otherwise(distance).cast("long")
