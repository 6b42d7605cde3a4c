"""Airline-name matching without regard to case and accents.

Spark has no Unicode normalisation expression, so the key is computed by a
small vectorised pandas UDF. Callers apply it to the distinct names only (a
handful of airlines), never to every offer row, and join the result back.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code inside the serialized UDFs, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name(text: str | None, strip: str = "both") -> str | None:
    """Canonical decomposition, combining marks removed, case folded, spaces trimmed.

    ``strip`` is ``"both"`` to trim leading and trailing spaces or ``"right"``
    to remove trailing spaces only.
    """
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    folded = bare.casefold()
    return folded.rstrip(" ") if strip == "right" else folded.strip(" ")


@F.pandas_udf(T.StringType())
def _fold_both(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold_name(s, "both"), na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_right(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold_name(s, "right"), na_action="ignore")


def name_key(c: Column | str, strip: str = "both") -> Column:
    """Column version of :func:`fold_name`; use it on distinct names."""
    c = F.col(c) if isinstance(c, str) else c
    return (_fold_right if strip == "right" else _fold_both)(c)


def name_keys(df: DataFrame, name_col: str, key_col: str = "name_key", strip: str = "both") -> DataFrame:
    """Distinct non-NULL values of ``name_col`` with their folded key."""
    names = df.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    return names.withColumn(key_col, name_key(name_col, strip))
