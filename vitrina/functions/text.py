"""Text column expressions: title case, blanks, prices, ids and URLs.

All are native Spark expressions so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split a string into runs of letters and single non-letters, keeping all pieces.
_LETTER_BOUNDARY = r"(?<=[^\p{L}])|(?=[^\p{L}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces of every kind, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c) -> Column:
    """Trim, lower-case, then upper-case the first letter after any non-letter.

    ``"L'AQUILA"`` becomes ``"L'Aquila"`` and ``"reggio-emilia"`` becomes
    ``"Reggio-Emilia"``; ``initcap`` would only split at white space.
    """
    pieces = F.split(F.lower(strip_ws(c)), _LETTER_BOUNDARY)
    return F.array_join(
        F.transform(pieces, lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 1 << 30))),
        "")


def is_blank(c) -> Column:
    """True when the value is null or empty after trimming white space."""
    return _col(c).isNull() | (strip_ws(c) == "")


def normalise_customer(c) -> Column:
    """Customer key used everywhere: lower-cased and trimmed."""
    return F.lower(strip_ws(c))


def price_value(c) -> Column:
    """Displayed price text to a number, or null when it does not parse.

    Every ',' becomes '.', the text is trimmed and cut at the first white
    space, then read as a decimal: '9,29' -> 9.29, '12.50 EUR' -> 12.5,
    '1.299,00' -> null (two dots), '€ 8.80' -> null.
    """
    text = strip_ws(F.regexp_replace(_col(c), ",", "."))
    first = F.try_element_at(F.split(text, r"\s"), F.lit(1))
    numeric = first.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(numeric, first.try_cast("double"))


def url_without_query(c) -> Column:
    """The URL cut at the first '?'."""
    return F.split_part(_col(c), F.lit("?"), F.lit(1))


def stable_product_id(merchant, url) -> Column:
    """First 24 lower-case hex characters of SHA-256 over 'merchant::url'."""
    return F.substring(F.sha2(F.concat(_col(merchant), F.lit("::"), _col(url)), 256), 1, 24)


def collapse_spaces(c) -> Column:
    """White space runs collapsed to one space, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def normalise_description(c) -> Column:
    """Lower-case, drop all but letters, digits and white space, squeeze spaces."""
    kept = F.regexp_replace(F.lower(_col(c)), r"(?U)[^\p{L}\p{N}\s]", "")
    return F.trim(F.regexp_replace(kept, r"(?U)\s+", " "))


def description_id(c) -> Column:
    """Product id from a description: equal for texts that differ in case, punctuation or white space only."""
    return F.sha2(normalise_description(c), 256)


def unit_tokens(normalised) -> Column:
    """Quantity tokens such as '500g' or '1.5l' in order of occurrence.

    A token is a number, directly or after one space, followed by one of the
    units g, kg, ml, l, cl, pz as a whole word; the space is dropped.
    """
    found = F.regexp_extract_all(
        _col(normalised), F.lit(r"(?<![\p{L}\p{N}])(\d+ ?(?:kg|g|ml|cl|l|pz))(?![\p{L}\p{N}])"), F.lit(1))
    return F.transform(found, lambda t: F.regexp_replace(t, " ", ""))
