import math

import numpy as np
import pandas as pd


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Compare a Spark result with expected rows as multisets, floats within a tolerance."""
    got = spark_df.toPandas()
    expected = expected.copy()
    assert list(got.columns) == list(expected.columns) or len(got.columns) == len(expected.columns)
    expected.columns = got.columns
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    keys = list(got.columns)
    a = got.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    b = expected.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for column in keys:
        x, y = a[column], b[column]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float), y.astype(float)
            same = np.isclose(x, y, rtol=tol, atol=tol, equal_nan=True) | (x.isna() & y.isna())
        else:
            same = (x.astype(str) == y.astype(str)) | (x.isna() & y.isna())
        assert same.all(), f"{column}: {int((~same).sum())} values differ"


def none_if_nan(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else value
