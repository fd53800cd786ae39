"""Scalar column functions.

All of them compile to Spark's built-in expressions, so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MONEY_RESULT = "decimal(28,2)"


def round_money(amount: Column) -> Column:
    """Round half up to two places, typed ``decimal(28,2)``."""
    return F.round(amount, 2).cast(MONEY_RESULT)


def month_label(ts: Column) -> Column:
    """Year and English month abbreviation such as ``2020-Nov`` (no zone shift)."""
    return F.date_format(ts, "yyyy-MMM")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_before(value: str, *keys: str) -> Column:
    """``value`` of the calendar month before, in a table with one row per ``keys`` and ``month``."""
    series = Window.partitionBy(*keys).orderBy("month")
    adjacent = F.lag("month").over(series) == F.add_months("month", -1)
    return F.when(adjacent, F.lag(value).over(series))


def days_between(end: Column, start: Column) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(end, start)


def trim_spaces_tabs(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def _accent_translation() -> tuple[str, str]:
    """Characters to rewrite for accent removal, derived from Unicode data.

    Every character of the Basic Multilingual Plane whose canonical
    decomposition is one base character plus combining marks maps to that
    base; combining marks themselves are deleted. The table is built by rule
    at import time, so ``F.translate`` can apply it JVM-side.
    """
    src, dst, marks = [], [], []
    for code in range(0x00C0, 0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base != ch and len(base) == 1 and len(decomposed) > 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(marks), "".join(dst)


_ACCENTED, _PLAIN = _accent_translation()


#: Hangul syllables are composed by rule from a leading consonant, a vowel and possibly a trailing consonant.
_SYLLABLES = 0xAC00
_LEADS, _VOWELS = [chr(x) for x in range(0x1100, 0x1113)], [chr(x) for x in range(0x1161, 0x1176)]
_TRAILS = ["", *(chr(x) for x in range(0x11A8, 0x11C3))]


def _decompose_hangul(text: Column) -> Column:
    pick = lambda letters, place: F.get(F.array(*map(F.lit, letters)), place.cast("int"))

    def letters(char: Column) -> Column:
        place = F.ascii(char) - _SYLLABLES
        trail, rest = place % len(_TRAILS), F.floor(place / len(_TRAILS))
        parts = pick(_LEADS, F.floor(rest / len(_VOWELS))), pick(_VOWELS, rest % len(_VOWELS)), pick(_TRAILS, trail)
        return F.when(char.between("\uac00", "\ud7a3"), F.concat(*parts)).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), letters), "")


def strip_accents(text: Column) -> Column:
    """Drop accents: canonical decomposition with combining marks removed."""
    plain = F.translate(text, _ACCENTED, _PLAIN)
    return F.when(plain.rlike("[\uac00-\ud7a3]"), _decompose_hangul(plain)).otherwise(plain)


def city_key(city: Column) -> Column:
    """Normalised city name: trimmed, inner white space collapsed, lower case, no accents."""
    collapsed = F.trim(F.regexp_replace(city, r"(?U)\s+", " "))
    return strip_accents(F.lower(collapsed))
