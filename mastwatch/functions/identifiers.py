"""Extract site and node ids from names, which vary across exports, lists and vendors."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, substring, translate

from mastwatch.config import NODE_ID_PATTERN, SITE_ID_PATTERN

# The digits 0 to 9 in their Arabic-Indic, Persian and full-width forms.
NON_ASCII_DIGITS = ("٠١٢٣٤٥٦٧٨٩", "۰۱۲۳۴۵۶۷۸۹", "０１２３４５６７８９")


def site_id_of(name: Column | str, pattern: str = SITE_ID_PATTERN) -> Column:
    """Extract the first site id found anywhere in the name, or null if there is none."""
    return regexp_substr(name, lit(pattern))


def node_id_of(name: Column | str) -> Column:
    """Extract the first node id (a site id followed by a node letter), or null if there is none."""
    return regexp_substr(name, lit(NODE_ID_PATTERN))


def extract_region(site_id: Column | str) -> Column:
    """Extract the region letter from a site id."""
    return substring(site_id, 1, 1)


def normalize_name(name: Column | str) -> Column:
    """Convert the name to uppercase letters and ASCII digits, as the id patterns require."""
    source_chars = ascii_lowercase + "".join(NON_ASCII_DIGITS)
    return translate(
        name, source_chars, ascii_uppercase + digits * len(NON_ASCII_DIGITS)
    )
