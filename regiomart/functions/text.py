"""Text cleaning for city and category names.

Spark's ``initcap`` only restarts a word after a space and ``trim`` only
removes spaces, while the names here need a word to restart after any
non-letter ("d'oeste" -> "D'Oeste", "xique-xique" -> "Xique-Xique",
"3d" -> "3D") and every kind of surrounding white space removed.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiomart.schemas import MISSING_CATEGORY

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, next line, and every space separator (\p{Z}, no-break space included).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The same characters one by one: U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = tuple(
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000")

# A run of letters of any script, or a run of anything else.
_LETTER_OR_OTHER_RUNS = r"\p{L}+|\P{L}+"


# Stands in for the original spaces while ``initcap`` works on added ones.
_SPACE_MARK = "\uE000"


def title_case_by_runs(c: Column) -> Column:
    """Title case by splitting into alternating runs of letters and non-letters;
    ``initcap`` capitalises exactly the first letter of a run of letters and
    leaves a run without letters unchanged. Exact for any input, but the
    lambda is interpreted row by row."""
    runs = F.regexp_extract_all(c, F.lit(_LETTER_OR_OTHER_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Built from code-generated string functions only: original spaces are
    parked on a private-use character, a space is put before every run of
    letters that follows a non-letter, ``initcap`` capitalises after each
    space, and the added spaces are taken out again. Text that already holds
    the private-use character takes the exact run-splitting form instead.
    Most names hold only letters and spaces, and for them ``initcap`` alone is
    exact, so the run marking is skipped.
    """
    parked = F.replace(c, F.lit(" "), F.lit(_SPACE_MARK))
    spaced = F.regexp_replace(parked, r"(\P{L})(?=\p{L})", "$1 ")
    marked = F.replace(F.replace(F.initcap(spaced), F.lit(" "), F.lit("")), F.lit(_SPACE_MARK), F.lit(" "))
    return (F.when(c.rlike(r"^[\p{L} ]*$"), F.initcap(c))
            .when(F.instr(c, _SPACE_MARK) > 0, title_case_by_runs(c))
            .otherwise(marked))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    The regular expression only runs on text that starts or ends with white space.
    """
    padded = F.substring(c, 1, 1).isin(*WHITE_SPACE_CHARS) | F.substring(c, -1, 1).isin(*WHITE_SPACE_CHARS)
    return F.when(padded, F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")).otherwise(c)


def clean_city(c: Column) -> Column:
    """City text as shown in reports: stripped, then title-cased; null stays null."""
    return title_case(strip_space(c))


def clean_category(c: Column, missing: str = MISSING_CATEGORY) -> Column:
    """Category as shown in reports: missing filled, underscores to spaces, title case."""
    return title_case(F.translate(F.coalesce(c, F.lit(missing)), "_", " "))


@cache
def _accented_letters() -> tuple[str, str]:
    """Every character that Unicode's canonical decomposition splits into one character and marks, and that character."""
    split = {chr(p): unicodedata.normalize("NFD", chr(p)) for p in range(0xC0, sys.maxunicode + 1) if unicodedata.decomposition(chr(p))}
    plain = {c: d[0] for c, d in split.items() if d != c and all(unicodedata.category(m)[0] == "M" for m in d[1:])}
    return "".join(plain), "".join(plain.values())


def plain_letters(c: Column) -> Column:
    """Lower-case text without accents, to compare spellings; letters like 'ø' are not accented and stay."""
    return F.lower(F.regexp_replace(F.translate(c, *_accented_letters()), r"\p{M}+", ""))
