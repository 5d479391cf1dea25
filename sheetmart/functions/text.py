"""Unicode text folding.

Spark has no Unicode normalization function, so compatibility decomposition
(NFKD) runs in an Arrow-batched pandas UDF.  Texts such as city names and
headers repeat heavily, so each batch folds every distinct value once and maps
the results back; the Python cost follows the number of distinct values, not
the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sheetmart.session import ship_package


def fold(value: str) -> str:
    """NFKD, drop combining marks, lower-case."""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def normalize_name(value: str) -> str:
    """Header rule: fold, trim white space at both ends, each space to '_'."""
    return fold(value).strip().replace(" ", "_")


def letters_and_digits(value: str) -> str:
    """NFKD, only letters and decimal digits kept, lower-case: the same for every way to space, accent or punctuate a text."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", value) if ch.isalpha() or ch.isdecimal()).lower()


def _per_distinct(values: pd.Series, fn) -> pd.Series:
    obj = values.astype(object)
    present = obj.notna()
    lookup = {v: fn(v) for v in pd.unique(obj[present])}
    return obj.map(lookup).where(present, None).astype(object)


@pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return _per_distinct(values, fold)


@pandas_udf(StringType())
def _normalize_udf(values: pd.Series) -> pd.Series:
    return _per_distinct(values, normalize_name)


@pandas_udf(StringType())
def _letters_and_digits_udf(values: pd.Series) -> pd.Series:
    return _per_distinct(values, letters_and_digits)


def fold_text(col: Column | str) -> Column:
    """Accent- and case-folded text (NFKD, no combining marks, lower case)."""
    ship_package()
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def normalize_text(col: Column | str) -> Column:
    """Header-style normalization: fold, trim, spaces to underscores."""
    ship_package()
    return _normalize_udf(F.col(col) if isinstance(col, str) else col)


def only_letters_and_digits(col: Column | str) -> Column:
    """The text's letters and decimal digits, without accents and in lower case."""
    ship_package()
    return _letters_and_digits_udf(F.col(col) if isinstance(col, str) else col)


def folded_contains(col: Column | str, needle: str) -> Column:
    """True when the folded text contains the folded needle; null text gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(fold_text(c).contains(fold(needle)), F.lit(False))


def literal_contains(col: Column | str, needle: str) -> Column:
    """Case-insensitive containment with no accent folding; null text gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains(needle.lower()), F.lit(False))
