"""Unicode text keys that the JVM has no built-in for.

Spark SQL lower-cases with simple case mapping and has no Unicode
normalisation, so full case folding and accent stripping run as Arrow-batched
pandas UDFs: whole column batches cross to Python at once, never single rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fold(s):
    return None if s is None else s.casefold()


def _search_key(s):
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.strip().casefold()


@pandas_udf(StringType())
def casefold(texts: pd.Series) -> pd.Series:
    """Full Unicode case folding (so 'Straße' and 'STRASSE' compare equal)."""
    return texts.map(_fold, na_action="ignore")


@pandas_udf(StringType())
def search_key(texts: pd.Series) -> pd.Series:
    """Matching key of a typed name: NFKD, combining marks removed, outer white
    space trimmed, then full case folding."""
    return texts.map(_search_key, na_action="ignore")


def search_key_of(query: str) -> str:
    """The same key computed for a literal query on the driver."""
    return _search_key(query)


def folded(c) -> Column:
    return casefold(F.col(c) if isinstance(c, str) else c)
