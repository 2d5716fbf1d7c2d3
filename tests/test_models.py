"""Tests for jobs with no SQL equivalent, validated against NumPy, error bounds, or held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from kinseg import models, plans, reports, segments
from kinseg.domain import CHILDREN, PARENTS, POPULATIONS
from kinseg.models.classifiers import predict_parent_labels
from kinseg.models.fitting import fit_logistic_regression
from kinseg.sources import Location, SourceConfig
from kinseg.statements import load_statements
from tests.support import (
    pairwise_distances,
    rows_to_matrix,
    read_rows,
    to_sorted_rows,
    run_duckdb_sql,
    standardise_matrix,
    write_table,
)

STATEMENTS = load_statements()


def run_statement(folder: str, name: str) -> list[dict]:
    return run_duckdb_sql(folder, STATEMENTS[name]).to_pylist()


def drop_nan_rows(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values).any(axis=1)]


def principal_coordinates(values: np.ndarray) -> np.ndarray:
    scaled = standardise_matrix(values)
    axes = np.linalg.svd(scaled, full_matrices=False).Vh[:2]
    return (
        scaled
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def group_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def area_under_curve(scores: np.ndarray, outcomes: np.ndarray) -> float:
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


@pytest.mark.parametrize(
    ("job", "population"),
    [
        (segments.parent_projection_2d, PARENTS),
        (segments.child_projection_2d, CHILDREN),
    ],
)
def test_pca_projection_matches_numpy(spark, tables, job, population):
    rows = sorted(
        read_rows(tables, population.labelled_table), key=lambda row: row["row_id"]
    )
    projected = to_sorted_rows(job(spark, tables))
    assert [row[:2] for row in projected] == [
        (row["row_id"], row["cluster"]) for row in rows
    ]
    assert np.allclose(
        [row[2:] for row in projected],
        principal_coordinates(rows_to_matrix(rows, population.features)),
    )


def test_projected_centres_match_mean_positions(spark, tables):
    expected = {}
    for population in POPULATIONS:
        rows = read_rows(tables, population.labelled_table)
        positions = principal_coordinates(rows_to_matrix(rows, population.features))
        labels = rows_to_matrix(rows, ["cluster"])[:, 0]
        for label in set(labels[~np.isnan(labels)]):
            expected[population.name, label, (labels == label).sum()] = positions[
                labels == label
            ].mean(axis=0)
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(segments.projected_segment_centres(spark, tables))
    }
    assert actual.keys() == expected.keys()
    assert all(np.allclose(actual[key], expected[key]) for key in actual)


def test_neighbour_map_preserves_neighbours_better_than_pca(spark, tables):
    def compute_trustworthiness(points, positions, k=10):
        """Return 1 if nearest neighbours in the embedding match those in feature space; about 0.5 by chance."""
        queries = slice(0, 300)
        ranks = (
            pairwise_distances(points[queries], points).argsort(axis=1).argsort(axis=1)
        )
        embedded_neighbours = pairwise_distances(positions[queries], positions).argsort(
            axis=1
        )[:, 1 : k + 1]
        return 1 - np.maximum(
            np.take_along_axis(ranks, embedded_neighbours, axis=1) - k, 0
        ).mean() / len(points)

    embedding_pdf = segments.neighbour_map_2d(spark, tables).toPandas()
    for population in POPULATIONS:
        rows = read_rows(tables, population.labelled_table)
        population_pdf = embedding_pdf[
            embedding_pdf.population == population.name
        ].set_index("row_id")
        assert len(population_pdf) == len(rows)
        population_pdf = population_pdf.loc[[row["row_id"] for row in rows]]
        values, positions = (
            rows_to_matrix(rows, population.features),
            population_pdf[["x", "y"]].to_numpy(),
        )
        pca_score = compute_trustworthiness(
            standardise_matrix(values), principal_coordinates(values)
        )
        assert compute_trustworthiness(standardise_matrix(values), positions) > max(
            pca_score, 0.93
        )
        means = population_pdf.groupby("cluster_label")[["x", "y"]].transform("mean")
        assert np.allclose(
            population_pdf[["segment_x", "segment_y"]], means, equal_nan=True
        )


def test_refinement_matches_ten_kmeans_iterations(spark, tables):
    centres = [
        row
        for row in run_statement(tables, "child_segment_centres")
        if None not in row.values()
    ]
    centres.sort(key=lambda row: row["cluster"])
    points = drop_nan_rows(
        rows_to_matrix(read_rows(tables, "child_training"), CHILDREN.features)
    )
    means = initial_means = rows_to_matrix(centres, CHILDREN.features)
    for _ in range(10):
        assignments = pairwise_distances(points, means).argmin(axis=1)
        means = np.array(
            [
                points[assignments == n].mean(axis=0) if n in assignments else mean
                for n, mean in enumerate(means)
            ]
        )
    shifts = np.linalg.norm(means - initial_means, axis=1)
    expected = [
        (
            centre["cluster"],
            centre["cluster_label"],
            (assignments == n).sum(),
            shifts[n],
            *means[n],
        )
        for n, centre in enumerate(centres)
    ]
    assert np.allclose(
        to_sorted_rows(models.child_centre_refinement(spark, tables)),
        expected,
        rtol=1e-9,
    )


def test_median_centres_are_within_tolerance_of_optimum(spark, tables):
    rows = drop_nan_rows(
        rows_to_matrix(
            read_rows(tables, "parent_training"), ["cluster", *PARENTS.scoring_features]
        )
    )
    medians = to_sorted_rows(models.parent_median_centres(spark, tables))
    assert [median[:2] for median in medians] == sorted(Counter(rows[:, 0]).items())
    for label, _, total_distance, *point in medians:
        points = rows[rows[:, 0] == label, 1:]
        optimum = points.mean(axis=0)
        for _ in range(1000):
            optimum = np.average(
                points,
                axis=0,
                weights=1 / (np.linalg.norm(points - optimum, axis=1) + 1e-9),
            )
        assert total_distance == pytest.approx(
            np.linalg.norm(points - point, axis=1).sum()
        )
        assert total_distance <= np.linalg.norm(points - optimum, axis=1).sum() * 1.001


def test_sweep_converges_and_cost_does_not_increase_with_k(spark, tables):
    points = drop_nan_rows(
        rows_to_matrix(read_rows(tables, "child_training"), CHILDREN.features)
    )
    sweep = np.array(to_sorted_rows(models.segment_count_sweep(spark, tables)))
    costs = []
    for k in range(2, 9):
        _, segment, n_rows, within_ss = sweep[sweep[:, 0] == k, :4].T
        centres = sweep[sweep[:, 0] == k, 4:]
        squared_distances = pairwise_distances(points, centres) ** 2
        assignments = squared_distances.argmin(axis=1)
        assert list(segment) == list(range(k)) and len(np.unique(centres, axis=0)) == k
        assert list(n_rows) == list(np.bincount(assignments, minlength=k))
        assert within_ss == pytest.approx(
            np.bincount(assignments, squared_distances.min(axis=1), k)
        )
        assert group_cost(points, assignments) >= 0.98 * within_ss.sum()
        costs.append(within_ss.sum())
    assert costs == sorted(costs, reverse=True)


def test_sweep_caps_k_at_distinct_row_count(spark, tmp_path):
    rows = [
        {"row_id": n, **dict.fromkeys(CHILDREN.features, 0.1 * (n % 3))}
        for n in range(30)
    ]
    write_table(tmp_path, "child_training", rows)
    sweep = to_sorted_rows(models.segment_count_sweep(spark, str(tmp_path)))
    assert [row[0] for row in sweep] == [2, 2, 3, 3, 3]
    assert [row[2:4] for row in sweep[2:]] == [(10, 0.0)] * 3


def test_discovered_segments_improve_fit_and_are_usable_for_scoring(
    spark, tables, tmp_path
):
    profiles = sorted(
        run_statement(tables, "parent_segmentation"),
        key=lambda row: row["prnts_cstmr_id"],
    )
    actual = to_sorted_rows(
        models.parent_segment_discovery(spark, tables, output=str(tmp_path))
    )
    assert [row[:2] for row in actual] == [
        (row["prnts_cstmr_id"], row["cluster"]) for row in profiles
    ]

    points = standardise_matrix(rows_to_matrix(profiles, PARENTS.features))
    old_labels, new_labels = np.array([row[1:] for row in actual]).T
    assert set(new_labels) == set(
        range(new_labels.max() + 1)
    ) and new_labels.max() < len(run_statement(tables, "parent_segment_centres"))
    means = np.array(
        [
            points[new_labels == label].mean(axis=0)
            for label in range(new_labels.max() + 1)
        ]
    )
    assert (
        pairwise_distances(points, means).argmin(axis=1) == new_labels
    ).mean() >= 0.95
    assert group_cost(points, new_labels) <= group_cost(points, old_labels)

    export = Location("csv", str(tmp_path), file_name="parents_labelled_2024-08-12.csv")
    rescored_df = plans.parent_segmentation(
        spark, SourceConfig(tables, {"parent_training": export})
    )
    assert rescored_df.where(
        col("cluster_label").between(0, int(new_labels.max()))
    ).count() == len(profiles)


def test_discovery_is_independent_of_partitioning(spark, tiny_tables, configure):
    baseline = to_sorted_rows(models.parent_segment_discovery(spark, tiny_tables))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        to_sorted_rows(models.parent_segment_discovery(spark, tiny_tables)) == baseline
    )


def test_lookalikes_are_the_nearest_standardised_profiles(spark, tables):
    profiles = sorted(
        run_statement(tables, "buyer_profile"), key=lambda row: row["prnts_cstmr_id"]
    )
    index_by_id = {row["prnts_cstmr_id"]: index for index, row in enumerate(profiles)}
    points = standardise_matrix(rows_to_matrix(profiles, PARENTS.features))
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    actual = to_sorted_rows(models.lookalike_parents(spark, tables))
    assert [row[:2] for row in actual] == [
        (parent, rank) for parent in index_by_id for rank in range(1, 11)
    ]
    assert np.allclose(
        [row[3] for row in actual],
        [distances[index_by_id[row[0]], index_by_id[row[2]]] for row in actual],
    )
    assert np.allclose([row[3] for row in actual], np.sort(distances)[:, :10].ravel())


def test_classifier_outperforms_nearest_centre_and_saved_model_scores_profiles(
    spark, tables, tmp_path
):
    rows = models.parent_segment_classifier(spark, tables, str(tmp_path)).collect()
    true_labels = {
        row["row_id"]: row["cluster"] for row in read_rows(tables, "parent_training")
    }
    centre_labels = {
        row["row_id"]: row["cluster_label"]
        for row in run_statement(tables, "stream_profile_scoring")
    }
    assert sorted(row[:3] for row in rows) == [
        (row_id, true_labels[row_id], centre_labels.get(row_id))
        for row_id in sorted(true_labels)
    ]
    labels = set(true_labels.values()) - {None}
    assert {row.predicted_label for row in rows} <= labels
    eval_rows = [row for row in rows if None not in row]
    assert sum(row.predicted_label == row.given_label for row in eval_rows) > sum(
        row.centre_label == row.given_label for row in eval_rows
    )

    profiles_df = spark.createDataFrame(
        run_duckdb_sql(tables, STATEMENTS["buyer_profile"])
    )
    predictions_df = predict_parent_labels(profiles_df, f"{tmp_path}/model")
    assert (
        predictions_df.where(col("predicted_label").isin(*labels)).count()
        == profiles_df.count()
    )


def test_classifier_predictions_have_no_label_leakage(spark, tmp_path):
    rows = [
        {
            "row_id": n,
            **dict.fromkeys(PARENTS.features, float(n)),
            "cluster": 1 + (n > 30),
        }
        for n in range(60)
    ]
    singletons = [
        {**rows[0], "row_id": 100 + n, name: -1e6, "cluster": 9 + n}
        for n, name in enumerate(PARENTS.features)
    ]
    write_table(tmp_path, "parent_training", rows + singletons)
    predictions_df = models.parent_segment_classifier(spark, str(tmp_path))
    assert predictions_df.where(
        "given_label >= 9 AND predicted_label = given_label"
    ).isEmpty()


def test_classifier_matches_nearest_centre_on_kmeans_labels(
    spark, tiny_tables, tmp_path
):
    points = drop_nan_rows(
        rows_to_matrix(
            read_rows(tiny_tables, "parent_training"), PARENTS.scoring_features
        )
    )
    means = points[:4]
    for _ in range(200):
        labels = pairwise_distances(means, points).argmin(axis=0)
        means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    rows = [dict(zip(PARENTS.scoring_features, point, strict=True)) for point in points]
    write_table(
        tmp_path,
        "parent_training",
        [{**row, "row_id": n, "cluster": labels[n]} for n, row in enumerate(rows)],
    )
    result_df = models.parent_segment_classifier(spark, str(tmp_path), str(tmp_path))
    _, true_labels, centre_labels, predictions = np.array(to_sorted_rows(result_df)).T

    # A row may be misclassified only if leaving it out of its centre's mean makes another centre the nearest.
    sizes, (nearest, second_nearest, *_) = np.bincount(labels)[labels], np.sort(
        pairwise_distances(means, points), axis=0
    )
    assert (centre_labels == true_labels).all() and (
        (predictions == true_labels)
        == (nearest * sizes <= second_nearest * (sizes - 1))
    ).all()
    assert (predictions == true_labels).mean() > 0.99
    rescored_df = predict_parent_labels(
        spark.read.parquet(f"{tmp_path}/parent_training.parquet"), f"{tmp_path}/model"
    )
    assert rescored_df.where("predicted_label <> cluster").isEmpty()


def test_logistic_regression_raises_if_not_converged(spark):
    features = array_to_vector(array("id")).alias("features")
    training_df = spark.range(100).select(features, expr("double(id > 20) AS label"))
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic_regression(training_df, max_iterations=2)


def test_classifier_learns_heavily_duplicated_outlier(spark, tmp_path):
    values = [(float(n), 1 + (n > 300)) for n in range(600)] + [(-1e6, 9)] * 300
    rows = [
        {"row_id": n, **dict.fromkeys(PARENTS.features, x), "cluster": y}
        for n, (x, y) in enumerate(values)
    ]
    write_table(tmp_path, "parent_training", rows)
    predictions_df = models.parent_segment_classifier(spark, str(tmp_path))
    assert (
        predictions_df.where("given_label = 9 AND predicted_label = 9").count() == 300
    )


@pytest.mark.parametrize("labels", [[4], [4, 4, None], [4, 7]])
def test_classifier_handles_very_few_labels(spark, tmp_path, labels):
    rows = [
        {"row_id": n, "age": float(n), "cluster": label}
        for n, label in enumerate(labels)
    ]
    write_table(tmp_path, "parent_training", rows)
    predictions = [
        row.predicted_label
        for row in models.parent_segment_classifier(spark, str(tmp_path)).collect()
    ]
    assert len(predictions) == len(labels) and set(predictions) <= {4, 7} & set(labels)


def test_propensity_scores_do_not_leak_future_orders(spark, tables, tmp_path):
    cutoff = date(2024, 2, 12)
    orders = run_statement(tables, "dated_orders")
    buyer_days = [
        (row["prnts_cstmr_id"], row["order_day"]) for row in orders if row["order_day"]
    ]
    past_orders = Counter(
        buyer
        for buyer, day in buyer_days
        if buyer is not None and date(2022, 2, 12) <= day <= cutoff
    )
    future_buyers = {
        buyer for buyer, day in buyer_days if cutoff < day <= date(2024, 8, 12)
    }
    scored = to_sorted_rows(models.repeat_purchase_propensity(spark, tables))
    assert [row[:3] for row in scored] == [
        (buyer, past_orders[buyer], buyer in future_buyers)
        for buyer in sorted(past_orders)
    ]
    assert all(0 <= row[3] <= 1 for row in scored)

    write_table(
        tmp_path,
        "order_history",
        [row for row in orders if row["order_day"] and row["order_day"] <= cutoff],
    )
    scored_at_cutoff = to_sorted_rows(
        models.repeat_purchase_propensity(spark, str(tmp_path))
    )
    assert [row[3] for row in scored_at_cutoff] == pytest.approx(
        [row[3] for row in scored], abs=1e-9
    )


def test_propensity_auc_exceeds_order_count_baseline(spark, sample_tables):
    scored_pdf = models.repeat_purchase_propensity(spark, sample_tables).toPandas()
    outcomes, scores, past_orders = (
        scored_pdf[name].to_numpy() for name in ("bought_again", "score", "past_orders")
    )
    assert area_under_curve(scores, outcomes) > area_under_curve(past_orders, outcomes)


def test_propensity_trains_on_short_history_and_raises_on_single_day(
    spark, sample_tables, tmp_path
):
    orders = [
        row
        for row in read_rows(sample_tables, "order_history")
        if (row["prf_ymd"] or "") >= "20230813"
    ]
    write_table(tmp_path / "short", "order_history", orders)
    scored_pdf = models.repeat_purchase_propensity(
        spark, f"{tmp_path}/short"
    ).toPandas()
    assert (
        scored_pdf[scored_pdf.past_orders == 1].score.nunique() > 10
        and scored_pdf.score.between(0, 1).all()
    )
    write_table(
        tmp_path / "one day",
        "order_history",
        [{**row, "prf_ymd": "20240101"} for row in orders],
    )
    with pytest.raises(ValueError, match="nothing to learn from"):
        models.repeat_purchase_propensity(spark, f"{tmp_path}/one day")


def split_reading_history(folder: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the catalogued books each login read before and during the held-out month."""
    catalogue = {row["book_cd"] for row in read_rows(folder, "book_catalog")}
    history = defaultdict(set)
    held_out = defaultdict(set)
    for row in run_statement(folder, "checked_actions"):
        if (
            row["status"] == "accepted"
            and row["member_code"] is not None
            and row["book_code"] in catalogue
        ):
            if row["action_day"] <= date(2024, 8, 12):
                split = history if row["action_day"] <= date(2024, 7, 12) else held_out
                split[row["member_code"]].add(row["book_code"])
    return history, held_out


def test_recommends_up_to_ten_unread_books_per_reader(spark, tables):
    history, _ = split_reading_history(tables)
    known_books = set().union(*history.values())
    recommended = defaultdict(list)
    for login, rank, book in to_sorted_rows(models.book_recommendations(spark, tables)):
        recommended[login].append(book)
        assert rank == len(recommended[login]) and book in known_books - history[login]
    assert all(
        len(set(recommended[login])) == min(10, len(known_books - read))
        for login, read in history.items()
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_tables):
    history, held_out = split_reading_history(sample_tables)
    reader_counts = Counter(book for books in history.values() for book in books)
    ranked_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline = [
        (login, book)
        for login, read in history.items()
        for book in [b for b in ranked_books if b not in read][:10]
    ]
    recommended = [
        (login, book)
        for login, _, book in to_sorted_rows(
            models.book_recommendations(spark, sample_tables)
        )
    ]
    hits, baseline_hits = (
        sum(book in held_out[login] for login, book in pairs)
        for pairs in (recommended, baseline)
    )
    assert hits > 1.3 * baseline_hits


def test_active_reader_estimates_are_within_tolerance(spark, tables):
    logins_by_day = defaultdict(list)
    for row in run_statement(tables, "checked_actions"):
        if row["status"] == "accepted" and row["member_code"] is not None:
            logins_by_day[row["action_day"]].append(row["member_code"])
    estimates = to_sorted_rows(reports.approx_active_readers(spark, tables))
    assert [row[:2] for row in estimates] == [
        (day, len(logins_by_day[day])) for day in sorted(logins_by_day)
    ]
    for day, _, daily, monthly in estimates:
        window_logins = set().union(
            *[
                logins_by_day[other]
                for other in logins_by_day
                if 0 <= (day - other).days < 30
            ]
        )
        assert daily == pytest.approx(len(set(logins_by_day[day])), rel=0.05, abs=3)
        assert monthly == pytest.approx(len(window_logins), rel=0.05, abs=3)


def test_active_reader_estimates_ignore_duplicates_and_row_order_at_scale(
    spark, tmp_path
):
    action = {"rms_action": "RMS_EB_RA", "media_fm": "PDF"}
    days = [str(date(2024, 1, 1) + timedelta(days=offset)) for offset in (0, 29)]
    rows = [
        {**action, "member_code": str(i), "stnd_ymd": days[i % 2]}
        for i in range(60_000)
    ]
    write_table(tmp_path / "once", "child_actions", rows)
    write_table(tmp_path / "twice", "child_actions", rows[::-1] * 2)
    baseline, duplicated = (
        to_sorted_rows(reports.approx_active_readers(spark, f"{tmp_path}/{name}"))
        for name in ("once", "twice")
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in duplicated]
    assert baseline[1][2:] == pytest.approx((30_000, 60_000), rel=0.03)


def test_segment_quantiles_are_within_rank_error_bound(spark, tables):
    rows = read_rows(tables, "parent_training")
    quantiles = to_sorted_rows(segments.approx_segment_quantiles(spark, tables))
    assert len(quantiles) == len({row["cluster"] for row in rows} - {None}) * len(
        PARENTS.features
    )
    for label, feature, n_values, *estimates in quantiles:
        values = drop_nan_rows(
            rows_to_matrix([row for row in rows if row["cluster"] == label], [feature])
        )
        assert n_values == len(values)
        for probability, value in zip((0.1, 0.5, 0.9), estimates, strict=True):
            if n_values:
                assert (
                    value in values
                    and (values < value).mean() - 0.01
                    <= probability
                    <= (values <= value).mean() + 0.01
                )
            else:
                assert value is None
