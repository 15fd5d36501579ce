"""Folding of free text keys for case- and accent-insensitive matching.

Spark has no Unicode normalisation function, so the two folds run as
vectorised pandas UDFs.  Callers apply them to distinct keys only (item types
or supplier names after a pre-aggregation), never to fact rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def fold_accents_text(s: str | None) -> str | None:
    """Decompose, drop combining marks, map đ/Đ to d and lower-case.

    White space is kept as it is.
    """
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.replace("đ", "d").replace("Đ", "d").lower()


def fold_spacing_text(s: str | None) -> str | None:
    """Compose (NFC), lower-case, trim and collapse inner white space runs."""
    if s is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", s).lower().strip())


@pandas_udf(StringType())
def _fold_accents_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_accents_text, na_action="ignore")


@pandas_udf(StringType())
def _fold_spacing_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_spacing_text, na_action="ignore")


def fold_accents(c: Column) -> Column:
    """Case- and accent-insensitive key of a text column."""
    return _fold_accents_udf(c)


def fold_spacing(c: Column) -> Column:
    """Spelling-noise-insensitive key (case and spacing) of a text column."""
    return _fold_spacing_udf(c)
