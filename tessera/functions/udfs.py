"""Python UDF forms of the licence decoder: row-at-a-time, SQL-registered and vectorized.

The trip jobs use the native ``company_name`` expression; these exist for callers
who need a Python function in SQL, and they agree with it given the same default.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import LICENCE_COMPANIES, UNKNOWN_COMPANY

# Python workers may not have this package installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def licence_to_company(code: str | None, default: str = UNKNOWN_COMPANY) -> str:
    """Company of one licence code; unknown or missing codes give ``default``."""
    if code is None:
        return default
    return LICENCE_COMPANIES.get(code, default)


def licence_udf(default: str = UNKNOWN_COMPANY):
    """Row-at-a-time Python UDF; every row crosses the JVM/Python boundary."""
    return F.udf(lambda code: licence_to_company(code, default), T.StringType())


def register_licence_udf(spark: SparkSession, name: str = "license_num", default: str = UNKNOWN_COMPANY):
    """Make the decoder callable from SQL as ``name(code)``."""
    return spark.udf.register(name, lambda code: licence_to_company(code, default), T.StringType())


def licence_pandas_udf(default: str = UNKNOWN_COMPANY):
    """Vectorized form: whole Arrow batches are mapped at once."""

    @F.pandas_udf(T.StringType())
    def decode(codes: pd.Series) -> pd.Series:
        return codes.map(LICENCE_COMPANIES).where(codes.isin(list(LICENCE_COMPANIES)), default)

    return decode
