"""Tests for property jobs whose results cannot be specified in SQL, and for saved job outputs."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from strataframe.operators.schema import MissingColumnsError
from strataframe.plans import (
    exports,
    extracts,
    housing,
    property_cleaning,
    property_clusters,
    property_features,
    property_outliers,
    property_profiles,
    property_study,
    sale_reports,
    sale_statistics,
)
from strataframe.plans.incremental import IncrementalExtract, extract_incremental_merge
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import PROPERTIES, SALES
from tests import laws
from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    query_frame,
    collect_tuples,
    read_job_outputs,
)

FEATURES = list(housing.CLUSTER_FEATURES)


@pytest.fixture(scope="module")
def properties(rough_dir):
    return query_frame("${properties}", rough_dir).set_index("id")


@pytest.fixture(scope="module")
def clean(rough_dir):
    return query_frame("${clean_properties}", rough_dir).set_index("id")


@pytest.fixture(scope="module")
def split_job(spark, rough_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("split")
    return (
        property_study.property_split(spark, rough_dir, str(output_dir)).toPandas(),
        output_dir,
    )


@pytest.fixture
def own_sources(rough_dir, tmp_path):
    """Return a per-test copy of the source directory that is safe to modify."""
    return shutil.copytree(rough_dir, str(tmp_path / "sources"))


def expect_row_count(expected_count, df):
    rows = df.collect()
    assert len(rows) == expected_count
    return rows


def list_versioned_tables(root_dir):
    return sorted(path.parent for path in Path(root_dir).rglob("_manifest.json"))


def test_extract_is_reused_unless_incomplete_or_stale(spark, own_sources, tmp_path):
    output_dir = str(tmp_path / "output")

    def run_extract():
        return extracts.extract_single_family_narrow(spark, own_sources, output_dir)

    initial_rows = collect_tuples(run_extract())
    assert_rows_equal(run_extract(), initial_rows)
    (version_dir,) = list_versioned_tables(output_dir)

    (version_dir / "_manifest.json").unlink()
    assert_rows_equal(run_extract(), initial_rows)
    assert list_versioned_tables(output_dir) != [version_dir]

    Path(SALES.path(own_sources), "part-0.parquet").unlink()
    rebuilt_rows = collect_tuples(run_extract())
    assert len(rebuilt_rows) < len(initial_rows)

    shutil.rmtree(own_sources)
    assert_rows_equal(run_extract(), rebuilt_rows)


def test_extracts_sharing_output_dir_do_not_collide(
    spark, rough_dir, source_dir, tmp_path
):
    jobs = [
        (extracts.extract_geolocated, rough_dir),
        (extracts.extract_single_family_enriched, rough_dir),
        (extracts.extract_geolocated, source_dir),
    ]
    assert len({job(spark, source, str(tmp_path)).count() for job, source in jobs}) == 3


def test_incremental_merge_upserts_and_permanently_deletes_sales(
    spark, table, source_dir, tmp_path
):
    property_df = (
        PROPERTIES.read(spark, source_dir)
        .where(housing.HAS_COORDINATES)
        .orderBy("id")
        .limit(1)
    )
    parcel_id = property_df.first().parcelid
    extract = IncrementalExtract(SavedTable(spark, str(tmp_path)))
    march = date(2017, 3, 1)
    june = date(2017, 6, 1)
    next_year = date(2018, 1, 1)

    def merge_and_read(load_name, *sales):
        schema = "parcelid bigint, logerror double, transactiondate date"
        extract.merge(
            [(load_name, table(schema, [(parcel_id, *sale) for sale in sales]))],
            property_df,
        )
        return extract.read().select("logerror", "transactiondate")

    new_sales = [(0.1, march), (None, march)]
    assert_rows_equal(
        merge_and_read("new", *new_sales, (0.3, date(2016, 12, 31)), (0.4, None)),
        new_sales,
    )
    assert_rows_equal(
        merge_and_read("corrections", (0.1, next_year), (None, june)), [(None, june)]
    )
    assert_rows_equal(merge_and_read("late", *new_sales), [(None, june)])


def test_incremental_extract_round_trips_and_applies_source_changes(
    spark, own_sources, tmp_path
):
    def run_merge():
        result_df = extract_incremental_merge(spark, own_sources, str(tmp_path))
        assert_tables_equal(extract_table.read(), result_df)
        return result_df.toPandas()

    extract_table = SavedTable(
        spark, str(tmp_path / "extract_incremental_merge" / "extract")
    )
    initial = run_merge()
    assert (
        len(run_merge()) == len(initial) > 0
        and len(extract_table.latest().notes["loads"]) == 3
    )

    part_file = Path(SALES.path(own_sources), "part-0.parquet")
    sales = pd.read_parquet(part_file)
    corrected = [initial.parcelid[0], 9.5, date(2017, 5, 5)]
    sales.loc[0, ["parcelid", "logerror", "transactiondate"]] = corrected
    sales.to_parquet(part_file)
    assert 9.5 in set(run_merge().logerror)
    assert len(extract_table.latest().notes["loads"][-1].split()) == 1


def test_export_overwrites_previous_output(spark, own_sources, tmp_path):
    for job in (exports.write_by_error_band, exports.csv_round_trip):
        job(spark, own_sources, str(tmp_path))
    partitioned_dir = tmp_path / "write_by_error_band" / "sales"
    assert len(list(partitioned_dir.glob("logerror_bin=*"))) == 4

    for part_file in Path(SALES.path(own_sources)).iterdir():
        pd.read_parquet(part_file).head(2).assign(logerror=[-1.0, 1.0]).to_parquet(
            part_file
        )
    Path(PROPERTIES.path(own_sources), "part-0.parquet").unlink()
    for job in (exports.write_by_error_band, exports.csv_round_trip):
        job(spark, own_sources, str(tmp_path))
    assert len(list(partitioned_dir.glob("logerror_bin=*"))) == 1
    assert (
        spark.read.parquet(str(partitioned_dir)).count()
        == SALES.read(spark, own_sources).count()
    )
    reader = spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n")
    exported_df = reader.csv(str(tmp_path / "csv_round_trip" / "properties"))
    assert exported_df.count() == PROPERTIES.read(spark, own_sources).count()


def test_cleaning_reports_null_counts_and_column_roles(spark, rough_dir, tmp_path):
    property_cleaning.property_clean(spark, rough_dir, str(tmp_path))
    outputs = read_job_outputs(spark, tmp_path / "property_clean")
    assert outputs["nulls_before"].over_limit.sum() == len(
        property_cleaning.SPARSE_COLUMNS
    )
    assert not outputs["nulls_after"].num_rows_missing.any()
    continuous_columns = (
        outputs["column_roles"].query("role == 'continuous'").column_name
    )
    assert set(continuous_columns) == {*property_study.MEASURES, "error"}


def test_split_covers_clean_rows_and_saves_features_and_target(spark, split_job, clean):
    split, output_dir = split_job
    assert dict(zip(split.id, split.logerror)) == clean.logerror.to_dict()
    laws.assert_split_sizes(split.split)
    outputs = read_job_outputs(spark, output_dir / "property_split")
    assert set(outputs["rows"]) - set(outputs["features"]) == {"logerror"}
    assert set(outputs["target"]) == {"id", "split", "logerror"}
    shapes = outputs["shapes"].set_index("table_name")
    assert shapes.row_count.to_dict() == split.split.value_counts().to_dict()


def test_exploration_uses_only_train_split(spark, rough_dir, split_job, tmp_path):
    train_ids = split_job[0].query("split == 'train'").id.tolist()
    expected_sql = """
        WITH clean AS (
            SELECT * REPLACE (CAST(bathroomcnt AS VARCHAR) AS bathroomcnt,
                              CAST(bedroomcnt AS VARCHAR) AS bedroomcnt), ${decade_label} AS decade
            FROM (${clean_properties})
        ), cells AS (
            SELECT id, ['logerror_bin', measure] AS family, logerror_bin AS level, value
            FROM clean UNPIVOT (value FOR measure IN (logerror, ${continuous_measures}))
            UNION ALL
            SELECT id, [category, 'logerror'], level, logerror
            FROM clean UNPIVOT (level FOR category IN (COLUMNS('roomcnt|desc|^county|decade')))
        ), observations AS (SELECT * FROM cells WHERE id IN TRAIN),
        levels AS (SELECT DISTINCT family, level, level AS place FROM cells)
        SELECT family[1] AS category, family[2] AS measure, * EXCLUDE (family)
        FROM (${chosen_tests})
    """.replace("TRAIN", str(train_ids))
    result_df = property_study.property_explore(spark, rough_dir, str(tmp_path))
    assert_tables_equal(result_df, query_frame(expected_sql, rough_dir, arrow=True))

    outputs = read_job_outputs(spark, tmp_path / "property_explore")
    assert set(outputs["sample"].id) == set(train_ids)
    assert set(outputs["correlations"].n) == set(outputs["lines"].n) == {len(train_ids)}
    assert set(outputs["subgroup_tests"].level) == {"Condominium", "059"}
    assert outputs["garage_histogram"].n.sum() == outputs["garage_counts"].n.sum() > 0
    assert len(outputs["densities"]) == 200 * (outputs["level_means"]["std"] > 0).sum()


def test_segmentation_clusters_only_train_split(spark, rough_dir, split_job, tmp_path):
    segments = property_study.property_segments(
        spark, rough_dir, str(tmp_path)
    ).toPandas()
    assert dict(zip(segments.id, segments.split)) == dict(
        zip(split_job[0].id, split_job[0].split)
    )
    train = segments.query("split == 'train'").dropna(subset=FEATURES)
    assert segments.cluster.count() == len(train)
    laws.assert_good_clustering(laws.standardised(train[FEATURES]), train.cluster, 5)
    outputs = read_job_outputs(spark, tmp_path / "property_segments")
    assert sorted(outputs["inertia_curve"].k) == list(range(2, 15))
    assert outputs["clusters"].max_value.max() == outputs["standardised"].logerror.max()


def test_study_resumes_from_last_completed_stage(
    spark, rough_dir, clean, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(property_study, "fit_kmeans", raise_interrupted)
        property_study.property_study_run(spark, rough_dir, str(tmp_path))
    tables_before_resume = list_versioned_tables(tmp_path)

    report_df = property_study.property_study_run(spark, rough_dir, str(tmp_path))
    shapes = {row.stage: row[1:] for row in report_df.collect()}
    assert (len(tables_before_resume), len(list_versioned_tables(tmp_path))) == (4, 7)
    ids = query_frame("${geolocated_sales}", rough_dir).id
    assert shapes["extract"] == (len(ids), 48)
    assert (shapes["deduplicated"], shapes["derived"]) == (
        (ids.nunique(), 48),
        (ids.nunique(), 37),
    )
    assert (shapes["clean"], shapes["centres"]) == ((len(clean), 30), (5, 4))
    laws.assert_split_sizes(
        s for s in ("train", "validate", "test") for _ in range(shapes[s][0])
    )

    assert_rows_equal(
        property_study.property_study_run(spark, rough_dir, str(tmp_path)),
        collect_tuples(report_df),
    )
    assert len(list_versioned_tables(tmp_path)) == 7


def test_study_raises_on_missing_source_column(spark, own_sources):
    for part_file in Path(SALES.path(own_sources)).iterdir():
        pd.read_parquet(part_file).drop(columns="logerror").to_parquet(part_file)
    with pytest.raises(
        MissingColumnsError, match="predictions_2017 lacks the columns: logerror"
    ):
        property_study.property_study_run(spark, own_sources)


def test_stratified_split_preserves_proportions_per_zip(spark, rough_dir, properties):
    split = property_features.split_stratified(spark, rough_dir).toPandas()
    assert sorted(split.id) == sorted(properties.index)
    for _, stratum in split.groupby("regionidzip", dropna=False):
        laws.assert_split_sizes(stratum.split)


def test_scatter_sample_downsamples_only_above_row_limit(spark, rough_dir, monkeypatch):
    population_sql = """
        SELECT DISTINCT id, logerror, ${continuous_measures}
        FROM (${sale_pairs}) WHERE logerror IS NOT NULL
    """
    sample_df = sale_reports.scatter_sample(spark, rough_dir)
    assert_tables_equal(sample_df, query_frame(population_sql, rough_dir, arrow=True))

    monkeypatch.setattr(housing, "PLOT_SAMPLE_ROWS", 100)
    first_run, second_run = (
        set(expect_row_count(100, sale_reports.scatter_sample(spark, rough_dir)))
        for _ in "12"
    )
    assert len(first_run) == 100 and first_run == second_run < set(sample_df.collect())


def assert_near_quantile(estimate, values, probability):
    tolerance = 0.001 + 2 / values.count()
    low, high = values.quantile(
        np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_approx_profiles_match_pandas_within_tolerance(spark, rough_dir, properties):
    for row in expect_row_count(
        36, property_profiles.approx_describe(spark, rough_dir)
    ):
        values = properties[row.column_name]
        assert (row.n, row.mean) == (values.count(), pytest.approx(values.mean()))
        assert_near_quantile(row.p50, values, 0.5)
    for row in expect_row_count(
        39, property_profiles.approx_distinct_counts(spark, rough_dir)
    ):
        values = properties.reset_index()[row.column_name]
        assert row[1:] == (values.count(), pytest.approx(values.nunique(), rel=0.05))
    for row in expect_row_count(
        55, property_profiles.approx_spearman(spark, rough_dir)
    ):
        pair = properties[[row.column_a, row.column_b]].dropna()
        assert row[2:] == (
            len(pair),
            pytest.approx(pair.corr("spearman").iloc[0, 1], abs=0.02),
        )


def test_outlier_counts_are_exact_for_approx_iqr_fences(spark, rough_dir, properties):
    has_values = (
        properties.groupby("fips")[list(housing.SIZE_AND_TAX_MEASURES)].count() > 0
    )
    counts_df = property_outliers.approx_outlier_counts(spark, rough_dir)
    for row in expect_row_count(has_values.sum().sum(), counts_df):
        values = properties[properties.fips == row.fips][row.column_name]
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert row[-2:] == (
            (values < row.lower_fence).sum(),
            (values > row.upper_fence).sum(),
        )


def test_approx_densities_match_exact_within_tolerance(spark, rough_dir):
    expected = query_frame(
        """
        WITH observations AS (
            SELECT family, level, value FROM (SELECT *, ${error_band} AS level FROM (${sale_pairs}))
            UNPIVOT (value FOR family IN (logerror, ${continuous_measures}))
        )
        SELECT * FROM (${densities}) ORDER BY family, level, point
        """,
        rough_dir,
    )
    actual = sale_statistics.approx_density_sweep(spark, rough_dir).toPandas()
    actual = actual.sort_values(["measure", "logerror_bin", "point"])
    assert actual.x.tolist() == pytest.approx(expected.x.tolist())
    assert actual.density.tolist() == pytest.approx(
        expected.density.tolist(), rel=0.005, abs=2e-12
    )


def test_cluster_profile_and_elbow_curve_cover_all_sales(spark, rough_dir):
    features_sql = """
        SELECT lotsizesquarefeet / nullif(calculatedfinishedsquarefeet, 0),
               basementsqft + garagetotalsqft, logerror, taxamount
        FROM (${filled_pairs})
    """
    points = laws.standardised(query_frame(features_sql, rough_dir).dropna())
    profile = (
        property_clusters.cluster_profile(spark, rough_dir)
        .toPandas()
        .sort_values("cluster")
    )
    labels = laws.squared_distances(points, profile.filter(like="centre_")).argmin(
        axis=1
    )
    laws.assert_good_clustering(points, labels, 5)
    assert profile.n.tolist() == np.bincount(labels).tolist()
    assert profile.max_logerror_z.tolist() == pytest.approx(
        points.logerror.groupby(labels).max()
    )

    elbow_df = property_clusters.property_elbow_curve(spark, rough_dir)
    for k, n, total_sum_squares, inertia in expect_row_count(13, elbow_df):
        assert (n, total_sum_squares) == (len(points), pytest.approx(points.size))
        assert inertia == pytest.approx(laws.best_inertia(points, k), rel=0.25)


def test_feature_groups_are_clustered_independently(spark, rough_dir, properties):
    census_code = properties.censustractandblock.where(
        lambda code: code.between(1e13, 1e14 - 1)
    )
    features = properties.fillna({"basementsqft": 0, "garagetotalsqft": 0})
    features = features.assign(
        county=census_code // 1e10 % 1000, tract=census_code // 1e4 % 1e6
    )
    segments = (
        property_clusters.feature_group_segments(spark, rough_dir)
        .toPandas()
        .set_index("id")
    )
    assert len(segments) == 3 * len(properties)
    for group, columns in property_clusters.FEATURE_GROUPS.items():
        points = features[list(columns)].dropna()
        group_rows = segments[segments.feature_group == group]
        assert set(group_rows.index[group_rows.complete]) == set(points.index)
        laws.assert_good_clustering(
            laws.standardised(points), group_rows.cluster[points.index], 5
        )


def test_house_details_are_clustered_on_one_hot_features(spark, rough_dir, properties):
    segments = property_clusters.house_details_segments(spark, rough_dir).toPandas()
    assert sorted(segments.id) == sorted(properties.index)
    details = segments.drop(columns=["id", "cluster"])
    indicators = pd.get_dummies(details, columns=details.columns, drop_first=True)
    laws.assert_good_clustering(indicators, segments.cluster, 5)


def test_zips_are_scaled_and_clustered_independently(spark, rough_dir, properties):
    feature_columns = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt"]
    complete_rows = properties[["regionidzip", *feature_columns]].dropna()
    segments = (
        property_clusters.segments_per_zip(spark, rough_dir).toPandas().set_index("id")
    )
    assert len(segments) == len(complete_rows)
    for _, zip_rows in complete_rows.groupby("regionidzip"):
        points = laws.min_max_scale(zip_rows[feature_columns])
        actual = segments.loc[zip_rows.index]
        assert actual.filter(like="scaled").to_numpy() == pytest.approx(
            points.to_numpy()
        )
        laws.assert_good_clustering(points, actual.cluster, 3)


def test_logerror_is_compared_between_location_clusters(spark, rough_dir):
    sales = query_frame("${sale_pairs}", rough_dir)[
        ["latitude", "longitude", "logerror"]
    ].dropna()
    results = property_clusters.segment_error_tests(spark, rough_dir).collect()
    centroids = {r.cluster_a: r[2:4] for r in results} | {
        r.cluster_b: r[4:6] for r in results
    }
    coordinates = sales[["latitude", "longitude"]]
    labels = laws.squared_distances(
        coordinates, [centroids[i] for i in range(5)]
    ).argmin(axis=1)
    laws.assert_good_clustering(coordinates, labels, 5)
    assert len(results) == 10
    for row in results:
        a, b = (sales.logerror[labels == cluster] for cluster in row[:2])
        assert row[6:10] == pytest.approx((len(a), len(b), a.mean(), b.mean()))

    values_sql = ", ".join(
        f"(0, {label}, '{x}'::DOUBLE)" for label, x in zip(labels, sales.logerror)
    )
    expected_sql = f"""
        WITH observations AS (FROM (VALUES {values_sql}) AS given(family, level, value)),
        levels AS (SELECT DISTINCT family, level, level AS place FROM observations)
        SELECT * EXCLUDE (family) FROM (${{chosen_tests}})
    """
    assert_rows_equal(
        query_frame(expected_sql, rough_dir, arrow=True),
        [r[:2] + r[6:] for r in results],
        1e-8,
    )


def test_model_fitted_on_sold_properties_also_scores_unsold(
    spark, rough_dir, properties, tmp_path
):
    scored_df = property_clusters.segment_model_scoring(spark, rough_dir, str(tmp_path))
    scores = scored_df.toPandas().set_index("id")
    taxes = properties[list(housing.TAX_MEASURES)].dropna()
    sold = taxes[
        properties.parcelid[taxes.index].isin(
            query_frame("${sales}", rough_dir).parcelid
        )
    ]
    assert set(scores.index[scores.fitted]) == set(sold.index)
    assert scores.cluster.count() == scores.squared_distance.count() == len(taxes)
    laws.assert_good_clustering(laws.standardised(sold), scores.cluster[sold.index], 5)
    model = read_job_outputs(spark, tmp_path / "segment_model_scoring")[
        "model"
    ].set_index("feature")
    points = ((taxes - sold.mean()) / sold.std(ddof=0))[model.index]
    distances = laws.squared_distances(points, list(zip(*model.centres)))
    assert scores.cluster[taxes.index].tolist() == distances.argmin(axis=1).tolist()
    assert scores.squared_distance[taxes.index].tolist() == pytest.approx(
        distances.min(axis=1)
    )
