"""Feature preparation: scaling by training standard deviations and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_std_scaler(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column's non-null training values (one aggregation;
    only one number per column reaches the driver). A constant column has exactly 0.0, which a
    rounded sum of squares may miss."""
    spread = lambda c: F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_samp(c))
    row = train.agg(*[spread(c).alias(c) for c in cols]).head()
    return {c: row[c] for c in cols}


def apply_std_scaler(df: DataFrame, stds: dict[str, float | None]) -> DataFrame:
    """Divide each column by its training standard deviation without centring; null stays
    null, and a column whose deviation is 0 or unknown becomes 0.0."""
    out = df
    for c, s in stds.items():
        if s is None or s == 0 or s != s:
            out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lit(0.0)))
        else:
            out = out.withColumn(c, F.col(c) / F.lit(float(s)))
    return out


def scale_by_training_std(df: DataFrame, cols: Sequence[str], train_flag: str = "is_train") -> DataFrame:
    """Scale ``cols`` of every row by standard deviations fitted on the training rows only."""
    return apply_std_scaler(df, fit_std_scaler(df.where(F.col(train_flag)), cols))


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column for Spark ML."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def fit_feature_scaling(train: DataFrame, cols: Sequence[str], output: str = "features"):
    """Fit vector assembly and scaling (standard deviation only, no centring) on training rows;
    the returned model transforms training and test rows alike."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(cols), outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol=output, withMean=False, withStd=True),
        ]
    ).fit(train)


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    prefix: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Columns by list, by name prefix, or all but some, always in table order."""
    cols = [
        c
        for c in df.columns
        if (keep is None or c in keep) and (prefix is None or c.startswith(prefix)) and c not in exclude
    ]
    return df.select(*cols)


def binarize_label(col: str, positive: str) -> Column:
    """1 when ``col`` equals ``positive`` exactly, else 0 (a null label gives 0)."""
    return F.when(F.col(col) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))
