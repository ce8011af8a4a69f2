"""Test customer, flower and listing job results that SQL cannot express, and saved outputs."""

import numpy as np
import pandas as pd
import pytest

from strataframe.plans import (
    cluster_counts,
    customer_clusters,
    customer_statistics,
    customers,
    flowers,
    listings,
)
from strataframe.sources.tables import CUSTOMERS
from strataframe.specifications import load_job_specifications
from tests import laws
from tests.comparing import (
    assert_rows_equal,
    query_frame,
    collect_tuples,
    read_job_outputs,
)

NUMBERS = list(customers.NUMERIC_COLUMNS)
MEASURES = list(flowers.FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def members(rough_dir):
    return query_frame("FROM mall_customers", rough_dir).set_index("customer_id")


@pytest.fixture(scope="module")
def blossoms(rough_dir):
    return query_frame("FROM flowers", rough_dir).set_index("row_id")


@pytest.fixture(scope="module")
def prepared_job(spark, rough_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    return (
        customers.mall_prepare_regression(spark, rough_dir, str(output_dir)).toPandas(),
        output_dir,
    )


@pytest.fixture(scope="module")
def prepared_split(prepared_job):
    return prepared_job[0].groupby("customer_id").split.first()


def assert_encoded_and_scaled(long_df, key, features):
    encoded = pd.get_dummies(features, drop_first=True).astype(float).sort_index()
    train = encoded[long_df.groupby(key).split.first() == "train"]
    scaled = (encoded - train.min()) / (train.max() - train.min()).replace(0, 1)
    for column, expected in (("value", encoded), ("scaled", scaled)):
        actual = long_df.pivot(index=key, columns="feature", values=column)
        pd.testing.assert_frame_equal(
            actual, expected, check_like=True, check_names=False
        )


def test_customers_are_prepared_for_regression(
    spark, members, prepared_job, prepared_split
):
    long_df, output_dir = prepared_job
    valid_df = members.dropna(thresh=3)
    assert_encoded_and_scaled(
        long_df, "customer_id", valid_df.drop(columns="spending_score")
    )
    laws.assert_split_sizes(prepared_split)
    outputs = read_job_outputs(spark, output_dir / "mall_prepare_regression")
    assert (
        len(outputs["outlier_distances"])
        == outputs["nulls_by_row"].n.sum()
        == len(members)
    )
    assert len(outputs["encoded"]) == len(outputs["target"]) == len(valid_df)
    assert "spending_score" not in outputs["features"]
    assert outputs["scaled_features"].query("split == 'train'").age.max() == 1


def test_mostly_null_target_is_returned_as_all_null_column(spark, table, tmp_path):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in CUSTOMERS.types.items())
    rows = [(i, None, 20 + i, None, 5 if i == 0 else None) for i in range(6)]
    table(schema, rows).write.parquet(CUSTOMERS.path(tmp_path))
    long_df = customers.mall_prepare_regression(spark, str(tmp_path))
    assert_rows_equal(long_df.select("feature", "spending_score"), [("age", None)] * 6)


def test_listing_split_is_stratified_by_target(spark, rough_dir, tmp_path):
    parsed = query_frame("${parsed_listings}", rough_dir).set_index("line_no")
    long_df = listings.listing_prepare_classification(
        spark, rough_dir, str(tmp_path)
    ).toPandas()
    assert_encoded_and_scaled(
        long_df, "line_no", parsed.dropna().drop(columns=["status", "target"])
    )
    for _, class_df in long_df.query("feature == 'area'").groupby("target"):
        laws.assert_split_sizes(class_df.split)
    bad_lines = read_job_outputs(spark, tmp_path / "listing_prepare_classification")[
        "bad_lines"
    ]
    assert dict(zip(bad_lines.line_no, bad_lines.reason)) == dict(
        parsed.status[parsed.status < "ok"]
    )
    assert bad_lines.line.notna().all()


def test_listing_preparation_is_independent_of_file_layout(spark, tmp_path):
    def write_and_prepare(dir_name, *file_contents):
        (tmp_path / dir_name).mkdir()
        for file_index, lines in enumerate(file_contents):
            text = "\n".join([";".join(listings.LAYOUT.types), *lines])
            (tmp_path / dir_name / f"{file_index}.txt").write_text(text)
        return listings.prepare_listing_files(
            spark, str(tmp_path / dir_name), str(tmp_path)
        )

    lines = [f"{i};2;9;1;gas;good;sold" for i in range(10)] + [
        "5;3;9;1;oil;good;sold"
    ] * 20
    baseline = write_and_prepare("one", lines)
    laws.assert_split_sizes(baseline.toPandas().split)
    assert_rows_equal(
        write_and_prepare("two", lines[:6:-1], ["broken", *lines[:7]]),
        collect_tuples(baseline),
    )
    outputs = read_job_outputs(spark, tmp_path / "prepare_listing_files")
    assert outputs["bad_lines"][["line", "reason"]].to_numpy().tolist() == [
        ["broken", "bad_shape"]
    ]
    assert (
        outputs["encoded"].heating_oil.sum()
        == outputs["scaled_features"].rooms.sum()
        == 20
    )


def test_train_customers_are_assigned_nearest_raw_and_scaled_centroids(
    spark, rough_dir, members
):
    result = customer_clusters.mall_cluster_points(spark, rough_dir).toPandas()
    train = result.query("split == 'train'").dropna(subset=NUMBERS)
    assert len(result) == len(members) and set(result.iloc[:, 5:].count()) == {
        len(train)
    }
    scaled = laws.min_max_scale(train[NUMBERS])
    assert train.iloc[:, 5:8].to_numpy() == pytest.approx(scaled.to_numpy())
    for space, points in (("raw", train[NUMBERS]), ("scaled", scaled)):
        labels = train[f"cluster_{space}"]
        centroids = train.groupby(labels).first().filter(like=f"{space}_centre_")
        assert (
            labels.tolist()
            == laws.squared_distances(points, centroids).argmin(axis=1).tolist()
        )
        laws.assert_good_clustering(points, labels, 5)


def test_exploration_uses_the_prepared_train_rows(
    spark, rough_dir, prepared_split, tmp_path
):
    train_ids = prepared_split.index[prepared_split == "train"].tolist()
    customers_df = CUSTOMERS.read(spark, rough_dir)
    customers_df.where(customers_df.customer_id.isin(train_ids)).write.parquet(
        CUSTOMERS.path(tmp_path)
    )
    expected_sql = """
        SELECT category, level_a, level_b, n_a, n_b, t, df, p_value, reject
        FROM ({mall_group_tests})
        UNION ALL
        SELECT 'spearman', column_a, column_b, n, n, rho, n - 2, p_value, reject
        FROM ({mall_spearman_tests})
    """.format(**load_job_specifications())
    result = customer_statistics.mall_explore(spark, rough_dir)
    assert_rows_equal(
        result, collect_tuples(query_frame(expected_sql, tmp_path, arrow=True))
    )


def test_train_customers_are_segmented_on_raw_and_scaled_features(
    spark, rough_dir, members, tmp_path
):
    result = customer_clusters.mall_segments(spark, rough_dir, str(tmp_path)).toPandas()
    assert len(result) == len(members)
    laws.assert_split_sizes(result.split)
    train = result.query("split == 'train'").dropna(subset=NUMBERS)
    assert result.cluster_raw.count() == result.cluster_scaled.count() == len(train)
    laws.assert_good_clustering(train[NUMBERS], train.cluster_raw, 5)
    laws.assert_good_clustering(
        laws.min_max_scale(train[NUMBERS]), train.cluster_scaled, 5
    )
    outputs = read_job_outputs(spark, tmp_path / "mall_segments")
    assert [len(outputs[name]) for name in sorted(outputs)] == [5, 5, 10, 10]


def test_feature_segments_exclude_target(spark, rough_dir, prepared_split):
    result = customer_clusters.mall_feature_segments(spark, rough_dir).toPandas()
    assert dict(zip(result.customer_id, result.split)) == prepared_split.to_dict()
    points = laws.min_max_scale(
        result.query("split == 'train'")[["age", "annual_income"]]
    ).dropna()
    clustered = result.dropna(subset="cluster")
    assert clustered.filter(like="scaled").to_numpy() == pytest.approx(
        points.to_numpy()
    )
    laws.assert_good_clustering(points, clustered.cluster, 5)


def test_centroids_are_sorted_and_match_cluster_sizes_and_inertia(
    spark, rough_dir, members
):
    points = members[NUMBERS].dropna()
    result = (
        customer_clusters.kmeans_centroids(spark, rough_dir)
        .toPandas()
        .sort_values("cluster")
    )
    assert result.age.is_monotonic_increasing
    distances = laws.squared_distances(points, result[NUMBERS])
    labels = distances.argmin(axis=1)
    laws.assert_good_clustering(points, labels, 5)
    assert result.n.tolist() == np.bincount(labels).tolist()
    assert result.inertia.tolist() == pytest.approx(
        np.bincount(labels, distances.min(axis=1))
    )


def test_kmeans_with_initial_centroids_matches_reference(spark, rough_dir, members):
    result = customer_clusters.kmeans_from_given_centres(spark, rough_dir).toPandas()
    expected = laws.run_reference_kmeans(
        members[NUMBERS].dropna(), customer_clusters.INITIAL_CENTROIDS
    )
    assert result.sort_values("cluster")[NUMBERS].to_numpy() == pytest.approx(
        expected, rel=1e-12
    )


def test_cluster_crosstab_matches_nearest_centroid_assignments(
    spark, rough_dir, members
):
    result = customer_clusters.compare_clusterings(spark, rough_dir).toPandas()
    points, labels = members[NUMBERS].dropna(), {}
    for space, features in (("raw", points), ("scaled", laws.min_max_scale(points))):
        centroids = result.groupby(f"cluster_{space}").first().filter(like=f"{space}_")
        labels[space] = laws.squared_distances(features, centroids).argmin(axis=1)
    counts = np.bincount(5 * labels["raw"] + labels["scaled"], minlength=25)
    assert (
        result.sort_values(["cluster_raw", "cluster_scaled"]).n.tolist()
        == counts.tolist()
    )


def test_stable_split_approximates_train_fraction(spark, rough_dir, members):
    split_df = customers.split_stable_shares(spark, rough_dir).toPandas()
    assert sorted(split_df.customer_id) == sorted(members.index)
    assert (split_df.split == "train").mean() == pytest.approx(
        0.6, abs=3 / len(members) ** 0.5
    )


def test_train_flowers_are_segmented(spark, rough_dir, blossoms):
    result = flowers.flower_segments(spark, rough_dir).toPandas().set_index("row_id")
    laws.assert_split_sizes(result.split)
    train = blossoms.loc[result.index[result.split == "train"], MEASURES].dropna()
    assert (len(result), result.cluster.count()) == (len(blossoms), len(train))
    laws.assert_good_clustering(
        laws.min_max_scale(train), result.cluster[train.index], 3
    )


def test_flowers_are_assigned_nearest_centroid(spark, rough_dir, blossoms):
    points = laws.min_max_scale(blossoms[MEASURES].dropna())
    result = (
        flowers.cluster_points(spark, rough_dir)
        .toPandas()
        .set_index("row_id")
        .loc[points.index]
    )
    assert result[MEASURES].to_numpy() == pytest.approx(points.to_numpy())
    centroids = result.groupby("cluster").first().filter(like="centre_")
    assert (
        result.cluster.tolist()
        == laws.squared_distances(points, centroids).argmin(axis=1).tolist()
    )

    counts = result.assign(species=blossoms.species).value_counts(
        ["cluster", "species"]
    )
    by_species = flowers.flower_species_by_cluster(spark, rough_dir).toPandas()
    assert (
        by_species.dropna().set_index(["cluster", "species"]).n.to_dict()
        == counts.to_dict()
    )
    assert by_species.groupby("cluster").share.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )


def test_elbow_curves_are_close_to_best_known_inertia(
    spark, rough_dir, members, blossoms
):
    points_by_curve = {
        "mall_raw": members[NUMBERS].dropna(),
        "mall_scaled": laws.min_max_scale(members[NUMBERS].dropna()),
        "flowers_scaled": laws.min_max_scale(blossoms[MEASURES].dropna()),
    }
    rows = cluster_counts.mall_flower_elbow_curves(spark, rough_dir).collect()
    assert len(rows) == 30
    for curve, k, n, total_ss, inertia in rows:
        points = points_by_curve[curve]
        assert (n, total_ss) == (
            len(points),
            pytest.approx(points.var(ddof=0).sum() * len(points)),
        )
        assert inertia == pytest.approx(laws.best_inertia(points, k), rel=0.25)


def test_each_dataset_is_segmented_with_selected_k(spark, rough_dir, tmp_path):
    summary = cluster_counts.choose_cluster_count(
        spark, rough_dir, str(tmp_path)
    ).toPandas()
    outputs = read_job_outputs(spark, tmp_path / "choose_cluster_count")
    assert set(summary.query("dataset == 'flowers'").k) == {3}
    for name in ("properties", "customers", "flowers"):
        clusters = summary[summary.dataset == name].set_index("cluster")
        assert outputs[f"{name}_curve"].query("chosen").k.tolist() == [len(clusters)]
        assert (
            outputs[f"{name}_segments"].cluster.value_counts().to_dict()
            == clusters.n.to_dict()
        )
