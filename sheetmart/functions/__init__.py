"""Column-level helpers shared by the operators."""

from sheetmart.functions.parse import blank_text, int_text
from sheetmart.functions.ratio import guarded_ratio, guarded_ratio_decimal
from sheetmart.functions.text import (
    fold_text,
    folded_contains,
    literal_contains,
    normalize_name,
    normalize_text,
)

__all__ = [
    "blank_text",
    "int_text",
    "guarded_ratio",
    "guarded_ratio_decimal",
    "fold_text",
    "folded_contains",
    "literal_contains",
    "normalize_name",
    "normalize_text",
]
