import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from strataframe.operators.clustering import kernels, reports
from strataframe.operators.clustering.categorical import cluster_categories
from strataframe.operators.clustering.kmeans import (
    fit_kmeans,
    refit_kmeans,
    sweep_kmeans,
)
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.clustering.per_group import cluster_within_groups
from strataframe.operators.scaling import Scaler
from tests import laws
from tests.comparing import assert_rows_equal, collect_tuples

IDENTITY_SCALER = Scaler.identity(["x", "y"])


@pytest.fixture
def plane(table):
    return lambda points: table(
        "x double, y double", [tuple(point) for point in points]
    )


@pytest.fixture
def small_samples(monkeypatch):
    monkeypatch.setattr("strataframe.operators.clustering.points.SAMPLE_POINTS", 40)


def make_blobs(num_blobs, blob_size, spread=1.0):
    rng = np.random.default_rng(2)
    angles = np.arange(num_blobs) * 2 * np.pi / num_blobs
    centres = 10 * np.c_[np.cos(angles), np.sin(angles)]
    return np.repeat(centres, blob_size, axis=0) + rng.normal(
        0, spread, (num_blobs * blob_size, 2)
    )


def test_finds_two_well_separated_clusters(plane):
    points_df = plane(
        [(10, 12), (0, 0), (0, 2), (10, 10), (None, 3), (float("nan"), 3)]
    )
    summary_df = reports.cluster_summary(
        points_df, fit_kmeans(points_df, IDENTITY_SCALER, 2), span_of="y"
    )
    assert_rows_equal(
        summary_df,
        [(0, 0.0, 1.0, 2, 2.0, 0.0, 2.0), (1, 10.0, 11.0, 2, 2.0, 10.0, 12.0)],
    )


def test_assign_breaks_ties_by_lowest_cluster_id_and_returns_null_for_incomplete_rows(
    plane,
):
    model = SegmentModel.unscaled(["x", "y"], [(2, 0), (0, 0)])
    points_df = plane([(1, 0), (0, 1), (None, 0), (9, 9)])
    assigned_df = model.assign(points_df, distance="d", where=col("y") < 9)
    assert collect_tuples(assigned_df.drop("x", "y")) == [
        (0, 1.0),
        (1, 1.0),
        (None, None),
        (None, None),
    ]


def test_handles_fewer_distinct_points_than_clusters(plane):
    points_df = plane([(0.1, 0.7)] * 3 + [(5, 5)])
    fit = sweep_kmeans(points_df, IDENTITY_SCALER, [4])[4]
    assert (fit.rows, fit.inertia) == (4, 0.0)
    sizes_df = reports.cluster_summary(points_df, fit.model).select("cluster", "n")
    assert_rows_equal(sizes_df, [(0, 3), (1, 1), (2, 0), (3, 0)])


def test_model_fitted_without_valid_rows_assigns_null(spark, plane):
    model = SegmentModel.from_table(
        fit_kmeans(plane([(None, 1)]), IDENTITY_SCALER, 3).to_table(spark)
    )
    assert_rows_equal(model.assign(plane([(1, 1)])), [(1.0, 1.0, None)])


def test_model_round_trip_preserves_scaler_and_centres(spark):
    model = SegmentModel(
        Scaler({"b": (1.0, 2.0), "a": (0.1, 3.0)}), [[0.0, 1 / 3], [2.0, 5.0]]
    )
    loaded = SegmentModel.from_table(model.to_table(spark).orderBy("feature"))
    assert loaded == model
    assert loaded.scaler.features == ["b", "a"]


def test_overlapping_clusters_converge_on_full_dataset(
    plane, small_samples, as_if_large
):
    points = make_blobs(6, 400, spread=5)
    model = fit_kmeans(plane(points), IDENTITY_SCALER, 4)
    laws.assert_good_clustering(
        points, laws.squared_distances(points, model.centres).argmin(1), 4
    )


def test_fit_is_independent_of_partitioning(plane, small_samples):
    points_df = plane(make_blobs(3, 300, spread=3))
    first, second = (
        fit_kmeans(df, IDENTITY_SCALER, 3)
        for df in (points_df, points_df.repartition(7))
    )
    assert np.array(first.centres) == pytest.approx(np.array(second.centres), rel=1e-12)


def test_extreme_outlier_does_not_mask_smaller_outliers(plane, small_samples):
    points = np.r_[make_blobs(1, 3000), [(1e9, 0), (0, 1e4), (0, -1e4)]]
    fit = sweep_kmeans(plane(points), IDENTITY_SCALER, [4])[4]
    assert fit.inertia == pytest.approx(points[:3000].var(axis=0).sum() * 3000)


def test_elbow_matches_true_cluster_count(spark, plane):
    points = make_blobs(4, 100)
    fits = sweep_kmeans(plane(points), IDENTITY_SCALER, range(2, 10))
    assert reports.find_elbow(fits) == 4
    for k, n, total_sum_of_squares, inertia in reports.inertia_curve(
        spark, fits
    ).collect():
        assert (n, total_sum_of_squares) == (
            400,
            pytest.approx(points.var(axis=0).sum() * 400),
        )
        distances = laws.squared_distances(points, fits[k].model.centres)
        assert inertia == pytest.approx(distances.min(axis=1).sum())


def test_refit_matches_lloyds_algorithm_and_keeps_empty_cluster_centre(plane):
    points = make_blobs(3, 100, spread=4)
    initial_centres = [(1, 1), (500, 500), (0, 0), (-1, 2)]
    model = SegmentModel.unscaled(["x", "y"], initial_centres)
    refitted = refit_kmeans(plane(points), model)
    assert np.array(refitted.centres) == pytest.approx(
        laws.run_reference_kmeans(points, initial_centres)
    )
    first_cluster_points = points[
        laws.squared_distances(points, initial_centres).argmin(axis=1) == 0
    ]
    one_step_model = refit_kmeans(plane(points), model, max_steps=1)
    assert one_step_model.centres[0] == pytest.approx(first_cluster_points.mean(axis=0))


def test_cross_tabulate_includes_empty_combinations(plane):
    models = {
        "wide": SegmentModel.unscaled(["x"], [(0,), (10,)]),
        "tall": SegmentModel.unscaled(["y"], [(0,), (4,)]),
    }
    assert_rows_equal(
        reports.cross_tabulate(plane([(0, 0), (0, 1), (9, 0), (None, 0)]), models),
        [
            (0, 0, 2, 0.0, 0.0),
            (0, 1, 0, 0.0, 4.0),
            (1, 0, 1, 10.0, 0.0),
            (1, 1, 0, 10.0, 4.0),
        ],
    )


def test_fits_separate_model_per_group(table, small_samples):
    groups = {
        "hot": make_blobs(5, 300, spread=2),
        "small": make_blobs(3, 5) * 100,
        "pair": np.array([(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]),
        None: np.array([(3.0, 3.0)]),
    }
    points_df = table(
        "g string, x double, y double", [(g, *p) for g in groups for p in groups[g]]
    )
    clustered = cluster_within_groups(points_df, ["x", "y"], ["g"], 3).toPandas()
    assert len(clustered) == sum(map(len, groups.values()))
    for _, members in clustered.groupby("g", dropna=False):
        laws.assert_good_clustering(members[["x", "y"]], members.cluster, 3)


@pytest.mark.parametrize("sampled", [False, True])
def test_empty_cluster_is_reseeded(plane, request, monkeypatch, sampled):
    if sampled:
        request.getfixturevalue("small_samples")
    initial_centres = np.array([(0.0, 1.0), (0.0, -1.0), (500.0, 500.0)])
    monkeypatch.setattr(kernels, "starting_centres", lambda *_: initial_centres.copy())
    points_df = plane(make_blobs(3, 100)).withColumn("g", lit(1))
    ungrouped_df = fit_kmeans(points_df, IDENTITY_SCALER, 3).assign(points_df)
    for clustered_df in (
        ungrouped_df,
        cluster_within_groups(points_df, ["x", "y"], ["g"], 3),
    ):
        assert_rows_equal(
            clustered_df.groupBy("cluster").count(), [(0, 100), (1, 100), (2, 100)]
        )


def test_categorical_clustering_is_weighted_by_row_count(table):
    rows = [("a", 1)] * 50 + [("a", 2)] * 50 + [("b", 3), (None, None)]
    clustered_df = cluster_categories(
        table("kind string, size int", rows), ["kind", "size"], 2
    )
    cluster_ids = {(row.kind, row.size): row.cluster for row in clustered_df.collect()}
    assert cluster_ids["a", 1] == cluster_ids[None, None] != cluster_ids["a", 2]
