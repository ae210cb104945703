"""Text normalisation for matching names and references.

Matching keys use Unicode NFKC normalisation and full case folding (so 'ß'
folds to 'ss'), then keep only letters and digits.  The JVM has no case
folding, so the key is computed in a vectorised pandas UDF: Arrow moves the
column in batches and each value is a short string.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _key(text: str | None, nfkc: bool) -> str | None:
    if text is None:
        return None
    if nfkc:
        text = unicodedata.normalize("NFKC", text)
    return "".join(ch for ch in text.casefold() if ch.isalnum())


@F.pandas_udf(T.StringType())
def _name_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _key(v, nfkc=True), na_action="ignore")


@F.pandas_udf(T.StringType())
def _reference_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _key(v, nfkc=False), na_action="ignore")


def name_key(c: str | Column) -> Column:
    """NFKC, case-folded, letters and digits only; '' when nothing is left."""
    return _name_key(F.col(c) if isinstance(c, str) else c)


def reference_key(c: str | Column) -> Column:
    """Case-folded, letters and digits only (no NFKC step)."""
    return _reference_key(F.col(c) if isinstance(c, str) else c)
