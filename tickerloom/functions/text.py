"""Normalization and parsing of symbols, filer keys and comma-decimal numbers. Unparseable text yields null."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    decode,
    lit,
    locate,
    nullif,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    try_url_decode,
    when,
)

# Suffix appended to a domestic exchange code to form its market symbol.
DOMESTIC_TICKER_SUFFIX = ".SA"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _null_unless_full_match(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def market_symbol(code: Column, suffix: str = DOMESTIC_TICKER_SUFFIX) -> Column:
    """Convert an exchange code to a market symbol by appending ``suffix``."""
    return concat(code, lit(suffix))


def exchange_code(symbol: Column, suffix: str = DOMESTIC_TICKER_SUFFIX) -> Column:
    """Convert a market symbol to an exchange code by stripping a trailing ``suffix``."""
    return regexp_replace(symbol, rf"\Q{suffix}\E\z", "")


def ticker_folder_name(ticker: Column, suffix: str = DOMESTIC_TICKER_SUFFIX) -> Column:
    """Build a ticker's output folder name by removing every occurrence of ``suffix``."""
    return replace(ticker, lit(suffix), lit(""))


def safe_name(symbol: Column) -> Column:
    """Replace dots with underscores so the symbol can be used as a column or file name."""
    return translate(symbol, ".", "_")


def trimmed_key(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from a key; null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def numeric_key(text: Column, max_digits: int | None = None) -> Column:
    """Parse a padded, digits-only key as a bigint, so ``000906`` becomes 906."""
    return _null_unless_full_match(
        trimmed_key(text), f"[0-9]{{1,{max_digits or ''}}}"
    ).try_cast("bigint")


def statement_amount(text: Column) -> Column:
    """Parse a comma-decimal amount with at most two decimal places, without loss of precision."""
    return translate(
        _null_unless_full_match(text, "-?[0-9]{1,18}(,[0-9]{1,2})?"), ",", "."
    ).try_cast("decimal(20,2)")


def sum_amounts(amount: Column) -> Column:
    """Aggregate statement amounts into an exact ``decimal(38,2)`` sum."""
    return F.sum(amount.cast("decimal(28,2)"))


def parse_comma_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a comma-decimal number like ``12,345``; null unless it fits the precision and scale without rounding."""
    valid_text = _null_unless_full_match(
        text, f"-?[0-9]{{1,{precision - scale}}}(,[0-9]{{1,{scale}}})?"
    )
    return translate(valid_text, ",", ".").try_cast(f"decimal({precision},{scale})")


def dotted_integer(text: Column) -> Column:
    """Parse an integer with dots as thousands separators, so ``890.000`` becomes 890000."""
    return _null_unless_full_match(
        replace(text, lit("."), lit("")), "[+-]?[0-9]+"
    ).try_cast("bigint")


def decode_latin1(content: Column | str) -> Column:
    """Decode bytes as Latin-1, which maps every byte to a character."""
    return decode(content, "ISO-8859-1")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF. A trailing line break produces an empty final element."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def file_extension(name: Column) -> Column:
    """Return the text after the last dot, or an empty string if there is no dot or only a leading one."""
    return when(locate(".", name, 2) > 0, substring_index(name, ".", -1)).otherwise("")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI or partition folder name, leaving ``+`` unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
