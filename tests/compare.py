"""Order-insensitive comparison of a Spark result with a reference pandas frame."""

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols):
    return [tuple(_norm(x) for x in r) for r in pdf[list(cols)].astype(object).itertuples(index=False)]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, ref: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    ref = ref.rename(columns=str)
    exp = sorted(rows_of(ref, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, e)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
