"""HTML entity decoding.

Spark's built-in functions have no HTML5 entity table, and the JVM's ``unescapeHtml4`` differs from the HTML5
rules on ``&apos;``, the 128-159 numeric range and entities without a semicolon. So this is a vectorised pandas
UDF over Python's ``html.unescape``: Arrow batches, one call per batch, and NULL stays NULL.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.session import ship_with_tasks


def _unescape_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


ship_with_tasks(__name__)
_unescape_udf = F.pandas_udf(_unescape_series, T.StringType())


def unescape_html(c) -> Column:
    """Decode named and numeric HTML entities once; unknown entities stay as written; NULL stays NULL."""
    return _unescape_udf(F.col(c) if isinstance(c, str) else c)
