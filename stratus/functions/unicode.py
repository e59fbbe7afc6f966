"""Unicode normalisation, which Spark has no built-in function for.

Vectorised pandas UDFs (Arrow batches).  They are applied only to small sets
of distinct names (the places cache, the distinct names of a grid point).
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)


def _folded(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x.strip()).casefold() if isinstance(x, str) else x)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a text column."""
    return F.pandas_udf(_nfc, T.StringType())(c)


def folded_name(c: Column) -> Column:
    """A name compared loosely: trimmed, NFC and case-folded."""
    return F.pandas_udf(_folded, T.StringType())(c)
