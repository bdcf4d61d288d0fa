"""Cleaning and parsing of raw code, name and numeric string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive placeholders that carrier dumps use for a missing name.
MISSING_NAMES = ["NULL", "N/A", ""]

_NUMBER = r"\A *[+-]?[0-9]+([.][0-9]*)? *\z"
_BARE_FRACTION = r"\A *[+-]?[.][0-9]+ *\z"


def upper_case(text: Column) -> Column:
    """Convert to uppercase using the Unicode root collation, so the result is independent of the JVM locale."""
    return F.collate(F.upper(F.collate(text.cast("string"), "UNICODE")), "UTF8_BINARY")


def tidy_code(code: Column) -> Column:
    """Trim spaces and convert to uppercase. Tabs and non-breaking spaces are preserved."""
    return upper_case(F.trim(code))


def has_text(text: Column) -> Column:
    """Return whether the value is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def carrier_code(code: Column, upper_first: bool = False) -> Column:
    """Strip everything but uppercase letters and digits from a carrier code: ``9E*`` becomes ``9E``.

    Lowercase letters are also removed (``Aa1`` becomes ``A1``), unless ``upper_first`` uppercases them first.
    """
    return F.regexp_replace(upper_case(code) if upper_first else code, "[^A-Z0-9]", "")


def carrier_name(name: Column) -> Column:
    """Trim a name and collapse its whitespace. Missing-name placeholders become null."""
    trimmed = F.trim(name)
    return F.when(~trimmed.isin(MISSING_NAMES), F.regexp_replace(trimmed, r"\s+", " "))


def lenient_int(value: Column) -> Column:
    """Parse a number or decimal string as a 32-bit integer, truncating toward zero.

    Anything else (``NA``, ``1e3``, ``7,5``, overflow) becomes null, regardless of ANSI mode.
    The type check is constant-folded during query planning.
    """
    text = value.cast("string")
    return (
        F.when(F.typeof(value) != "string", value.try_cast("int"))
        .when(text.rlike(_NUMBER), F.substring_index(text, ".", 1).try_cast("int"))
        .when(text.rlike(_BARE_FRACTION), 0)
    )
