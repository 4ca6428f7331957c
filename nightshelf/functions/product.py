"""Business rules for parsing product columns and deriving values from them."""

from collections.abc import Sequence

from nightshelf.functions.sql import literal
from nightshelf.functions.text import BLANK_TEXTS, blank_to_null


def enabled_flag(inactive_flag: str) -> str:
    """Treat a product as enabled unless its inactive flag is exactly 'Y'."""
    return f"(NOT ({inactive_flag} <=> 'Y'))"


def yes_no_to_boolean(flag: str) -> str:
    """Map 'Y' to true, 'N' to false and anything else to null."""
    return f"CASE {flag} WHEN 'Y' THEN true WHEN 'N' THEN false END"


def product_link(
    url: str, has_item_pages: str, code: str, *, base: str, suffix: str
) -> str:
    """Build the product URL for shopping feeds, or null if the product has no page.

    If `url` points to a shared price list and the brand has item pages, link to the item page
    instead: `base` followed by the item code.
    """
    use_item_page = f"contains({url}, 'pricelist') AND {has_item_pages}"
    page_url = f"IF({use_item_page}, {literal(base)} || {code}, 'http://' || {url})"
    return f"IF({url} <> '', {page_url} || {literal(suffix)}, NULL)"


def category_root(path: str) -> str:
    """Extract the top-level category from a path such as 'A > B > C'."""
    return f"substring_index({path}, ' >', 1)"


def split_list(text: str, blanks: Sequence[str] = BLANK_TEXTS) -> str:
    """Split on pipes and commas, preserving order, duplicates, whitespace and empty tokens."""
    comma_delimited = f"replace({blank_to_null(text, blanks)}, '|', ',')"
    return f"coalesce(split({comma_delimited}, ',', -1), array())"


def parse_link_targets(text: str) -> str:
    """Parse a delimited list into distinct, non-empty product identifiers."""
    return f"array_except({split_list(text)}, array(''))"


def check_digit(barcode: str, length: int) -> str:
    """Compute the expected GS1 check digit for a barcode of `length` digits in total."""
    weighted_digits = (
        f"{3 if (length - pos) % 2 else 1} * try_cast(substr({barcode}, {pos}, 1) AS INT)"
        for pos in range(1, length)
    )
    return f"pmod(-({' + '.join(weighted_digits)}), 10)"
