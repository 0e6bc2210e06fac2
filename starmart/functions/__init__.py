"""Column expressions shared by the jobs; all run inside Spark's codegen."""

from starmart.functions.text import (
    city_from_address,
    is_valid_number,
    normalize_tag,
    parse_count,
    parse_review_count,
    strip_ws,
    terms,
    word_count,
)
from starmart.functions.positions import first_element, unpivot_positions, widen_positions

__all__ = [
    "city_from_address",
    "first_element",
    "is_valid_number",
    "normalize_tag",
    "parse_count",
    "parse_review_count",
    "strip_ws",
    "terms",
    "unpivot_positions",
    "widen_positions",
    "word_count",
]
