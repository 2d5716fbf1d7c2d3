"""Segment classifiers trained on the full labelled dataset rather than just its centres."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    exp,
    expr,
    get,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS
from kinseg.features.reading import summarise_reading
from kinseg.functions.numeric import (
    all_finite,
    finite_or_null,
    filter_finite_rows,
    with_squared_distances,
)
from kinseg.models.fitting import fit_logistic_regression
from kinseg.operators.centres import (
    Centres,
    build_candidates_sql,
    compute_segment_centres,
    with_nearest_centres,
)
from kinseg.operators.moments import compute_group_moments
from kinseg.operators.relational import skew_join, union_all
from kinseg.segments.labelled import compute_population_centres
from kinseg.session import (
    map_in_parallel,
    materialise,
    resolve_output_folder,
    save_scratch,
)
from kinseg.sources import Source, Tables
from kinseg.sources.files import Folder

FOLDS = 3
# Variance of the quantisation error from rounding the child features to integers.
ROUNDING_VARIANCE = 1 / 12


def _log_scaling_stages(df: DataFrame, features: Sequence[str]) -> list[Transformer]:
    """Build stages that log-scale the long-tailed features, mean-impute missing values and assemble a vector."""

    def build_scaling_sql(name: str, fallback: str) -> str:
        return f"if(abs(double({name})) < double('inf'), asinh({name}), {fallback})"

    means = df.selectExpr(
        *[f"coalesce(avg({build_scaling_sql(name, 'NULL')}), 0)" for name in features]
    ).first()
    columns = {
        f"log_{name}": build_scaling_sql(name, f"{mean:.9f}D")
        for name, mean in zip(features, means, strict=True)
    }
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(columns), outputCol="features"),
    ]


class _Labeller(NamedTuple):
    """Stages that add ``regression_label``, plus the centres if their training accuracy is at least as high."""

    regression: list[Transformer]
    centres: Centres | None

    @property
    def stages(self) -> list[Transformer]:
        """Pipeline stages that add ``predicted_label``."""
        label_sql = (
            _nearest_centre_sql(self.centres) if self.centres else "regression_label"
        )
        return [
            *self.regression,
            SQLTransformer(
                statement=f"SELECT *, {label_sql} AS predicted_label FROM __THIS__"
            ),
        ]

    def label_held_out(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` to held-out rows of the labelled set. Centre predictions are leave-one-out."""
        prediction_col = "unaided_label" if self.centres else "regression_label"
        scored = PipelineModel(self.regression).transform(df)
        return scored.withColumn(
            "predicted_label", coalesce(prediction_col, "regression_label")
        )


def _nearest_centre_sql(centres: Centres) -> str:
    """Build SQL for the nearest centre's label, falling back to ``regression_label`` if a feature is missing."""
    is_scorable = " AND ".join(
        f"abs(double({name})) < double('inf')" for name in centres.features
    )
    return f"if({is_scorable}, array_min({build_candidates_sql(centres)}).cluster_label, regression_label)"


def _fit_labeller(examples: DataFrame, labels: Sequence[int]) -> _Labeller:
    """Fit logistic regression and nearest-centre models to ``given_label``, and select by training accuracy."""
    if len(labels) == 1 or examples.isEmpty():
        return _Labeller(
            [
                SQLTransformer(
                    statement=f"SELECT *, {labels[0]} AS regression_label FROM __THIS__"
                )
            ],
            None,
        )
    labels_sql = f"array({', '.join(map(str, labels))})"
    indexed = examples.withColumn(
        "label", expr(f"array_position({labels_sql}, given_label) - 1")
    )
    regression = [
        fit_logistic_regression(indexed, family="multinomial", regParam=1e-4, tol=1e-3),
        SQLTransformer(
            statement=f"SELECT *, {labels_sql}[int(prediction)] AS regression_label FROM __THIS__"
        ),
    ]
    centres = compute_segment_centres(examples, "given_label", PARENTS.scoring_features)
    if not centres.usable:
        return _Labeller(regression, None)
    correct_diff_sql = f"count_if(given_label = {_nearest_centre_sql(centres)}) - count_if(given_label = regression_label)"
    use_centres = (
        PipelineModel(regression)
        .transform(examples)
        .selectExpr(correct_diff_sql)
        .first()[0]
        >= 0
    )
    return _Labeller(regression, centres if use_centres else None)


def _with_centre_labels(df: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest-centre prediction ``centre_label`` and its leave-one-out equivalent ``unaided_label``.

    Leaving a row out only moves its own label's centre away from it, by a factor of n / (n - 1) in each feature.
    """
    if not centres.usable:
        return df.withColumns(
            dict.fromkeys(("centre_label", "unaided_label"), lit(None).cast("int"))
        )
    features = centres.features
    aggregates = [
        struct(
            count(finite_or_null(f)).alias("n"), avg(finite_or_null(f)).alias("mean")
        ).alias(f)
        for f in features
    ]
    segment_stats = save_scratch(
        df.groupBy("given_label").agg(struct(*aggregates).alias("own"))
    )
    stats = col("own")
    first = get("nearest", 0)
    second = get("nearest", 1)
    loo_sq_distance = sum(
        F.pow(try_divide((col(f) - stats[f].mean) * stats[f].n, stats[f].n - 1), 2)
        for f in features
    )
    is_still_nearest = ~first.cluster_label.eqNullSafe(col("given_label")) | (
        loo_sq_distance <= second.squared_distance
    )
    centre_by_column = {
        "centre_label": first,
        "unaided_label": when(is_still_nearest, first).otherwise(second),
    }
    is_scorable = all_finite(df, features)
    ranked = with_nearest_centres(
        skew_join(df, segment_stats, ["given_label"], "left"),
        centres,
        "nearest",
        count=2,
    )
    labelled = ranked.withColumns(
        {
            name: when(is_scorable, centre.cluster_label)
            for name, centre in centre_by_column.items()
        }
    )
    return labelled.drop("own", "nearest")


def predict_parent_labels(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_label`` to buyer profiles using a model saved by ``parent_segment_classifier``."""
    return (
        PipelineModel.load(model_path)
        .transform(profiles)
        .select(*profiles.columns, "predicted_label")
    )


def parent_segment_classifier(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a parent segment classifier and return each row's predicted and nearest-centre labels.

    Uses logistic regression on all 13 features, unless the nearest-centre model has equal or better training
    accuracy, as it does for k-means labels. Predictions are out-of-fold, so they can be evaluated fairly against
    the given labels. A final model trained on all labelled rows is saved to ``output/model``.
    """
    tables = Tables(spark, source)
    centres = compute_population_centres(tables, PARENTS)
    labels = [centre.label for centre in centres.segments]
    if not labels:
        raise ValueError("the labelled parent set has no labels to learn from")
    parents = tables[PARENTS.labelled_table].withColumnRenamed("cluster", "given_label")
    scaling_stages = _log_scaling_stages(parents, PARENTS.features)
    scaled = PipelineModel(scaling_stages).transform(
        _with_centre_labels(parents, centres)
    )
    columns = (
        "row_id",
        "given_label",
        "centre_label",
        "unaided_label",
        "features",
        *centres.features,
    )
    prepared = materialise(
        scaled.select(*columns, pmod(xxhash64("row_id"), lit(FOLDS)).alias("fold"))
    )
    examples = prepared.filter(col("given_label").isNotNull())
    training_sets = [
        examples.filter(col("fold") != held_out) for held_out in range(FOLDS)
    ]
    *fold_models, final_model = map_in_parallel(
        spark,
        lambda train_df: _fit_labeller(train_df, labels),
        [*training_sets, examples],
    )

    with Folder(
        spark, resolve_output_folder(spark, output, "parent-classifier")
    ).staged("model") as path:
        PipelineModel([*scaling_stages, *final_model.stages]).save(path)
    predictions = union_all(
        model.label_held_out(prepared.filter(col("fold") == fold))
        for fold, model in enumerate(fold_models)
    )
    return predictions.select(
        "row_id", "given_label", "centre_label", "predicted_label"
    )


def predict_naive_bayes(
    df: DataFrame, labelled: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``cluster_label`` and its ``probability`` using a Gaussian naive Bayes model fitted on ``labelled``.

    Uses the log-sum-exp trick so that an outlier's likelihoods cannot all underflow to zero.
    """
    class_stats = compute_group_moments(
        filter_finite_rows(labelled, ["cluster", *features]), "cluster", features
    )
    if not class_stats:
        raise ValueError(
            "the labelled set has no labelled row with a value for every feature"
        )
    n_rows, means, variances = map(np.array, zip(*class_stats.values(), strict=True))
    scales = np.sqrt(2 * (variances + ROUNDING_VARIANCE))
    offsets = np.log(scales).sum(axis=1) - np.log(n_rows)
    min_nll = array_min("_surprises")
    normaliser = aggregate(
        "_surprises", lit(0.0), lambda acc, nll: acc + exp(min_nll - nll)
    )
    label = element_at(
        lit(list(class_stats)), array_position("_surprises", min_nll).cast("int")
    )
    return (
        with_squared_distances(df, features, means, "_surprises", scales, offsets)
        .withColumns({"cluster_label": label, "probability": 1 / normaliser})
        .drop("_surprises")
    )


def child_segment_probabilities(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each child's most likely segment and its probability, accounting for segment size and variance."""
    tables = Tables(spark, source)
    features = CHILDREN.features
    children = filter_finite_rows(summarise_reading(tables, run_date), features)
    scored = predict_naive_bayes(children, tables[CHILDREN.labelled_table], features)
    return scored.select("chldn_cstmr_id", "cluster_label", "probability")
