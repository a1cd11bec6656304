"""Peer groups of funds by return and risk profile (k-means over per-fund features).

Features per fund, all computed as Spark aggregates:

* mean 1-year and 3-year return from the cleaned performance snapshots;
* annualised volatility of daily NAV returns and the maximum drawdown from
  the cleaned NAV history.

Features are standardised (zero mean, unit variance) and clustered with Spark
ML's distributed k-means; funds lacking a feature get the feature's mean so
every fund with NAV or performance data is placed in a group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.nav import clean_kept_lines
from fundlake.operators.timeseries import daily_returns_from_kept, max_drawdown
from fundlake.session import stored

FEATURES = ("avg_return_1y", "avg_return_3y", "volatility", "max_drawdown")


def fund_features(raw_nav: DataFrame, clean_perf: DataFrame) -> DataFrame:
    """One row per fund with the four profile features (nulls where unknown)."""
    # Volatility and drawdown both read the kept lines.
    kept = stored(clean_kept_lines(raw_nav, extras=()).select("amfi_code", "date", "nav"), "kept-nav")
    vol = (daily_returns_from_kept(kept).groupBy("amfi_code")
           .agg((F.stddev_samp("daily_return") * F.sqrt(F.lit(365.0))).alias("volatility")))
    dd = max_drawdown(kept).select("amfi_code", "max_drawdown")
    perf = (clean_perf.where(F.col("amfi_code").isNotNull()).groupBy("amfi_code")
            .agg(F.avg("return_1y").alias("avg_return_1y"), F.avg("return_3y").alias("avg_return_3y")))
    return perf.join(vol, "amfi_code", "full").join(dd, "amfi_code", "full")


def fund_return_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each fund to one of ``k`` peer clusters; returns the features too."""
    # Every step of the fit reads the features, one row per fund.
    features = stored(features, "fund-features")
    means = features.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    filled = features.fillna({c: float(means[c] or 0.0) for c in FEATURES})
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(
        assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    raw = features.select("amfi_code", *[F.col(c).alias(f"_orig_{c}") for c in FEATURES])
    return model.transform(scaled).select("amfi_code", F.col("cluster").cast("int")).join(
        raw, "amfi_code").select("amfi_code", "cluster",
                                 *[F.col(f"_orig_{c}").alias(c) for c in FEATURES])
