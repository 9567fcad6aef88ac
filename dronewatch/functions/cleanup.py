"""Text cleanup that Spark has no expression for."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clean_text(s: str | None) -> str | None:
    """NFKC-normalize, strip white space at both ends, lower-case."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().lower()


def _clean_series(values: pd.Series) -> pd.Series:
    return values.map(clean_text)


def clean_event_type(col: Column) -> Column:
    """Column form of clean_text, evaluated on Arrow batches.

    The pandas UDF is built on use, since building it needs a running session.
    """
    return pandas_udf(_clean_series, "string")(col)
