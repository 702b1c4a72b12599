"""Scalar cleaning and key functions over text columns.

All are built-in Spark expressions, so they run inside whole-stage code generation. The one exception is
``unescape_html`` (see ``masterkit.functions.html``), which needs the HTML5 entity table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation used wherever names are matched or grouped: case-, accent- and trailing-space-insensitive.
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"
# Collation for codes and identifiers: case- and trailing-space-insensitive only.
CODE_COLLATION = "UTF8_LCASE_RTRIM"

# Characters removed by the legacy-name match key: space, en dash and / % - ' " . ( ) + , # ! ; @ & * : =
MATCH_KEY_DELETED = " –/%-'\".()+,#!;@&*:="

# Strict month/day/four-digit-year text, one or two digit month and day.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_MDY_HMS = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
# Surrounding whitespace (Unicode aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, data_type) -> Column:
    """Cast that yields NULL instead of failing under ANSI mode."""
    return _col(c).try_cast(data_type)


def name_key(c) -> Column:
    """Comparison key for names: equal when text differs only in case, accents or trailing spaces."""
    return F.collate(_col(c), NAME_COLLATION)


def code_key(c) -> Column:
    """Comparison key for codes: equal when text differs only in case or trailing spaces."""
    return F.collate(_col(c), CODE_COLLATION)


def parse_date_strict(c) -> Column:
    """``M/d/yyyy`` text to a date; ISO text, impossible dates, padding and anything else give NULL."""
    c = _col(c)
    return F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))


def normalize_date(c) -> Column:
    """``M/d/yyyy`` text that is a real date becomes ``yyyy-MM-dd``; empty text becomes NULL; other text passes."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(parse_date_strict(c), "yyyy-MM-dd"), c)
    )


def normalize_datetime(c) -> Column:
    """``M/d/yyyy H:m:s`` text becomes ``yyyy-MM-dd HH:mm:ss``; empty text becomes NULL; other text passes."""
    c = _col(c)
    parsed = F.when(c.rlike(_MDY_HMS), F.try_to_timestamp(c, F.lit("M/d/yyyy H:m:s")))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(parsed, "yyyy-MM-dd HH:mm:ss"), c)
    )


def blank_to_null(c, whitespace: bool = True) -> Column:
    """Empty text (and, with ``whitespace``, whitespace-only text) becomes NULL; nothing else is trimmed."""
    c = _col(c)
    if whitespace:
        return F.when(~c.rlike(r"(?U)^\s*$"), c)
    return F.nullif(c, F.lit(""))


def strip_space(c) -> Column:
    """Remove surrounding whitespace of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_int(c, on_error: str = "null") -> Column:
    """Read text as a decimal number and truncate toward zero to a long.

    Exact for up to 19 digits, since it goes through ``decimal(38,18)`` rather than ``double``. Blank text gives
    NULL. Unreadable text or a value outside the long range gives NULL with ``on_error="null"``; with
    ``on_error="keep"`` the result is text and unreadable values pass through unchanged.
    """
    c = _col(c)
    # A long fraction is cut off in the text, since the decimal cast would round it.
    whole = F.regexp_replace(strip_space(c), r"^([+-]?\d+)\.\d*$", "$1")
    parsed = try_cast(try_cast(whole, "decimal(38,18)"), "bigint")
    if on_error == "keep":
        return F.when(blank_to_null(c).isNull(), F.lit(None).cast("string")).otherwise(
            F.coalesce(parsed.cast("string"), c)
        )
    if on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'keep', not {on_error!r}")
    return parsed


def parse_int_failed(c) -> Column:
    """True for non-blank text that ``parse_int`` cannot read."""
    c = _col(c)
    return blank_to_null(c).isNotNull() & parse_int(c).isNull()


def parse_bool(c) -> Column:
    """``true`` in any case gives true; other text, empty included, gives false; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.lower(c) == F.lit("true"))


def match_key(c) -> Column:
    """Legacy-name match key: delete spaces, en dashes and ``/%-'".()+,#!;@&*:=``; case and underscores stay."""
    return F.translate(_col(c), MATCH_KEY_DELETED, "")


def upper_or_null(c) -> Column:
    """Upper-case by full Unicode rules; empty text becomes NULL."""
    return F.upper(F.nullif(_col(c), F.lit("")))


def truncate_to_width(c, width: int) -> Column:
    """Keep the first ``width`` characters (code points)."""
    return F.substring(_col(c), 1, width)


def file_name(url) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(url), "/", -1)


def classify_feed_file(url) -> Column:
    """Feed period from the file name: ``w`` weekly, ``x`` deactivation report, else ``m`` monthly."""
    name = F.lower(file_name(url))
    return (
        F.when(name.contains("weekly"), F.lit("w"))
        .when(name.contains("deactivated"), F.lit("x"))
        .otherwise(F.lit("m"))
    )


def part_number(name) -> Column:
    """The integer right after the last ``Part`` in a file name, or NULL when there is none."""
    digits = F.regexp_extract(_col(name), r".*Part([0-9]+)", 1)
    return try_cast(F.nullif(digits, F.lit("")), "int")


def contains_ci(c, keyword: str) -> Column:
    """True when the text contains ``keyword`` in any letter case."""
    return F.lower(_col(c)).contains(keyword.lower())
