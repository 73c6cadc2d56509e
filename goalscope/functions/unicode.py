"""Unicode normalisation of display names.

Spark has no built-in Unicode normaliser, so NFC runs as an Arrow-batched
pandas UDF.  It is applied to distinct names only (roster-sized), never to
the goal history.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


@pandas_udf(StringType())
def bare_letters(names: pd.Series) -> pd.Series:
    """Names in lower case without accents and white space, so different spellings of one name are equal."""
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M") and not c.isspace()).lower()
    return names.map(lambda s: None if s is None else bare(s))
