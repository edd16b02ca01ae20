"""Text normalisation that Spark's built-in functions do not cover."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run this module's functions; ship them with the task so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_spelling(text: str | None) -> str | None:
    """NFC-normalised, stripped of surrounding white space, lower-cased."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def canonical_spelling_udf(values: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_spelling`; apply it to distinct values only."""
    return values.map(canonical_spelling, na_action="ignore")
