"""Feature standardisation to mean 0 and population standard deviation 1."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, sqrt, struct, when

from kinseg.functions.numeric import exact_mean, exact_variance, finite_or_null


def nullify_non_finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double and replace non-finite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in features})


def unpivot_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the features to long format: ``keys``, ``feature`` and ``value`` (null if missing or non-finite)."""
    unpivoted = df.unpivot(list(keys), list(features), "feature", "value")
    return unpivoted.withColumn("value", finite_or_null("value"))


def compute_feature_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, ``mean``, ``sd`` and the ``scale`` divisor, with one row per feature.

    Missing values are skipped. A constant feature gets a scale of 1.
    """
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            exact_mean(name).alias("mean"),
            exact_variance(name).alias("variance"),
        )
        for name in features
    ]
    aggregated = nullify_non_finite(df, features).agg(
        count("*").alias("n_rows"), array(*summaries).alias("summaries")
    )
    sd = sqrt("variance")
    return aggregated.select("n_rows", inline("summaries")).select(
        "feature",
        "n_values",
        (col("n_rows") - col("n_values")).alias("n_missing"),
        "mean",
        sd.alias("sd"),
        when(sd > 0, sd).otherwise(1.0).alias("scale"),
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with per-feature means and scales, fitted on one DataFrame and reusable on others."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler on all rows of ``df`` in one pass."""
        stats = {
            row.feature: row for row in compute_feature_stats(df, features).collect()
        }
        means = tuple(stats[name].mean or 0.0 for name in features)
        return cls(
            tuple(features), means, tuple(stats[name].scale for name in features)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with standardised values. Missing values become null."""
        parameters = zip(self.features, self.means, self.scales, strict=True)
        return df.withColumns(
            {
                name: (finite_or_null(name) - mean) / scale
                for name, mean, scale in parameters
            }
        )

    def centre(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with standardised values, imputing missing values with the mean."""
        return self.transform(df).fillna(0.0, list(self.features))


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardise the features with a scaler fitted on ``df`` itself."""
    return Scaler.fit(df, features).transform(df)
