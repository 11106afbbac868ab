"""Parse and normalize URLs, labels and error messages into grouping keys for reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpulse.functions.columns import ColumnOrName

# URL prefixes of the conversion funnel steps.
SEARCH_PAGE = "/page/search"
PRODUCT_PAGE = "/page/product"
CART_PAGE = "/page/cart"
CHECKOUT_PAGE = "/page/checkout"


def page_of(url: ColumnOrName) -> Column:
    """Extract the page type: the letters after a leading ``/page/``, or ``other`` if no match."""
    return F.coalesce(_extract_or_null(url, "^/page/([a-z]+)"), F.lit("other"))


def path_of(url: ColumnOrName) -> Column:
    """Strip the query string and fragment from ``url``."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def extract_product_id(url: ColumnOrName) -> Column:
    """Extract the product ID from a product page URL; null for other URLs."""
    return _extract_or_null(url, f"^{PRODUCT_PAGE}/([^/?#]+)")


def extract_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first value of query parameter ``name``, undecoded; null if absent or empty.

    Unlike ``parse_url``, this also handles URLs with spaces or other unescaped characters.
    """
    return _extract_or_null(url, f"^[^?#]*[?](?:[^#]*?&)??{name}=([^&#]*)")


def extract_search_term(url: ColumnOrName) -> Column:
    """Extract the search term, collapsing literal and encoded spaces; null if absent or blank."""
    normalized = F.regexp_replace(
        extract_query_parameter(url, "q"), "(?:[ +]|%20)++", " "
    )
    return F.nullif(F.trim(normalized), F.lit(""))


def extract_error_signature(message: ColumnOrName) -> Column:
    """Return the first line of ``message`` with numbers masked and case and whitespace normalized.

    A null message yields an empty string. Stack trace lines are ignored because they vary with the
    call path for the same type of error.
    """
    first_line = F.substring_index(message, "\n", 1)
    masked = F.regexp_replace(
        F.regexp_replace(first_line, "[0-9]+", "#"), "[ \t]+", " "
    )
    return normalize_lower(masked, "")


def normalize_lower(text: ColumnOrName, default: str) -> Column:
    """Trim ``text`` and lowercase its ASCII letters; return ``default`` if null or empty."""
    return _default_if_empty(
        F.translate(F.trim(text), ascii_uppercase, ascii_lowercase), default
    )


def normalize_upper(text: ColumnOrName, default: str) -> Column:
    """Trim ``text`` and uppercase its ASCII letters; return ``default`` if null or empty."""
    return _default_if_empty(
        F.translate(F.trim(text), ascii_lowercase, ascii_uppercase), default
    )


def _extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _default_if_empty(text: Column, default: str) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))
