"""String normalization for codes and names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflift.functions.logic import Expression, column, first_match

SKU_PREFIX = "SKU-"


def to_snake_case(text: Expression) -> Column:
    """Lowercase the text and replace each hyphen and space with an underscore."""
    return F.translate(F.lower(column(text)), "- ", "__")


def clean_name(text: Expression) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(column(text)))


def lower_without_spaces(text: Expression) -> Column:
    """Lowercase the text and remove all spaces, preserving accents and punctuation."""
    return F.replace(F.lower(column(text)), F.lit(" "))


def name_key(text: Expression) -> Column:
    """Build a match key by lowercasing the text and keeping only ASCII letters and digits."""
    return F.regexp_replace(F.lower(column(text)), "[^a-z0-9]", "")


def extract_distinct_words(text: Expression) -> Column:
    """Extract distinct lowercase alphanumeric tokens, ignoring single letters."""
    token_pattern = F.lit(r"[\p{L}\p{N}]{2,}|\p{N}")
    return F.array_distinct(
        F.regexp_extract_all(F.lower(column(text)), token_pattern, 0)
    )


def is_sku(product_key: Expression) -> Column:
    """Return true if the product key starts with the SKU prefix, ignoring case."""
    return F.startswith(F.upper(column(product_key)), F.lit(SKU_PREFIX))


def normalize_spellings(
    text: Expression, spellings: Mapping[str, Sequence[str]]
) -> Column:
    """Map text to a canonical value by its lowercase spelling. Unmatched text is unchanged."""
    lowercased = F.lower(column(text))
    canonical = first_match(
        {value: lowercased.isin(*variants) for value, variants in spellings.items()}
    )
    return F.coalesce(canonical, column(text))
