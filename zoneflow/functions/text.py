"""Text normal form used to find spelling variants of one name.

Spark has no Unicode normalization function, so this is an Arrow-batched
pandas UDF.  Callers apply it to distinct values only, after an aggregation,
so its cost grows with the number of distinct names, not with rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _normal_form(names: pd.Series) -> pd.Series:
    # NFC, then default (locale-free) lower-casing, then trimmed with inner white space runs collapsed.
    return names.str.normalize("NFC").str.lower().str.split().str.join(" ")


def normalize_name(c: Column) -> Column:
    return _normal_form(c)
