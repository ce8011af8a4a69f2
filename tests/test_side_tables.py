"""Check the side output tables that jobs save against pandas reference results."""

import numpy as np
import pytest

from strataframe.cli import discover_jobs
from strataframe.plans import customers, flowers, housing, property_features
from strataframe.sources.tables import PROPERTIES
from tests import laws
from tests.comparing import query_frame, read_job_outputs


@pytest.fixture(scope="module")
def run(spark, rough_dir, tmp_path_factory):
    """Return a function that runs a job by name and returns its result and saved outputs."""
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_job(job_name):
        result = discover_jobs()[job_name](spark, rough_dir, str(output_dir)).toPandas()
        return result, read_job_outputs(spark, output_dir / job_name)

    return run_job


@pytest.fixture(scope="module")
def extract(rough_dir):
    return query_frame("${geolocated_sales}", rough_dir)


def columns_to_dict(pdf, key_column, value_column):
    return dict(zip(pdf[key_column], pdf[value_column]))


def count_nulls_by_row(pdf, threshold=-1):
    null_counts = pdf.isna().sum(axis=1)
    return null_counts[null_counts > threshold].value_counts().to_dict()


def pruned(pdf):
    pruned_pdf = pdf.drop(columns=list(housing.UNINFORMATIVE_COLUMNS))
    pruned_pdf = pruned_pdf.dropna(axis=1, thresh=round(len(pdf) / 2))
    return pruned_pdf.dropna(thresh=round(0.75 * pruned_pdf.shape[1]))


def test_extract_summary(run, extract):
    _, outputs = run("extract_summary")
    assert sorted(outputs["first_rows"].id) == sorted(extract.id)[:5]
    assert columns_to_dict(
        outputs["nulls_by_row"], "num_cols_missing", "n"
    ) == count_nulls_by_row(extract)
    assert columns_to_dict(
        outputs["mostly_empty_rows"], "num_cols_missing", "n"
    ) == count_nulls_by_row(extract, 24)


def test_property_outlier_audit(run, extract):
    outliers, outputs = run("property_outlier_audit")
    null_counts = extract.isna().sum()
    reported_nulls = columns_to_dict(
        outputs["mostly_missing_columns"], "column_name", "num_rows_missing"
    )
    assert (
        reported_nulls == null_counts[null_counts > 0.75 * len(extract)].to_dict() != {}
    )
    assert columns_to_dict(
        outputs["mostly_empty_rows"], "num_cols_missing", "n"
    ) == count_nulls_by_row(extract, 24)
    land_use_counts = pruned(extract).propertylandusedesc.value_counts().to_dict()
    assert columns_to_dict(outputs["land_uses"], "value", "n") == land_use_counts
    medians = outliers.filter(like="_outlier").replace(0, np.nan).median().to_dict()
    assert columns_to_dict(outputs["distances"], "column_name", "p50") == pytest.approx(
        medians, nan_ok=True
    )


def test_prune_missing(run, rough_dir):
    _, outputs = run("prune_missing")
    expected = pruned(query_frame("${properties}", rough_dir).set_index("id"))
    actual = outputs["pruned"].set_index("id")
    assert list(actual) == list(expected) and sorted(actual.index) == sorted(
        expected.index
    )
    assert actual.taxamount.sum() == pytest.approx(expected.taxamount.sum())


def test_one_hot_encode(run):
    result, outputs = run("one_hot_encode")
    encoded = outputs["encoded"]
    field_names = columns_to_dict(outputs["fields"], "field", "name")
    passthrough_columns = [
        name
        for name in PROPERTIES.types
        if name not in property_features.ENCODED_COLUMNS
    ]
    assert [name for name in encoded if name not in field_names] == passthrough_columns
    nonzero = encoded.melt("id", list(field_names)).query("value == 1")
    active = result.dropna(subset="active")
    assert set(zip(nonzero.id, nonzero.variable.map(field_names))) == set(
        zip(active.id, active.active)
    )
    assert len(active) > len(encoded) > 0


def test_mall_summary(run, rough_dir):
    _, outputs = run("mall_summary")
    mall_customers = query_frame("FROM mall_customers", rough_dir)
    attributes = mall_customers.drop(columns=customers.KEY)
    assert (
        sorted(outputs["first_rows"].customer_id)
        == sorted(mall_customers.customer_id)[:5]
    )
    assert (
        columns_to_dict(outputs["columns"], "column_name", "non_null")
        == mall_customers.count().to_dict()
    )
    medians = attributes[list(customers.NUMERIC_COLUMNS)].median().to_dict()
    assert columns_to_dict(outputs["statistics"], "column_name", "p50") == medians
    reported_nulls = columns_to_dict(
        outputs["nulls_by_column"], "column_name", "num_rows_missing"
    )
    assert reported_nulls == attributes.isna().sum().to_dict()
    assert columns_to_dict(
        outputs["nulls_by_row"], "num_cols_missing", "n"
    ) == count_nulls_by_row(attributes)


def test_mall_explore(run):
    _, outputs = run("mall_explore")
    laws.assert_split_sizes(outputs["split"].split)
    train = outputs["split"].query("split == 'train'")
    assert len(outputs["lines"]) == 3
    for fit in outputs["lines"].itertuples():
        x, y = train[[fit.column_a, fit.column_b]].dropna().to_numpy(float).T
        assert [fit.slope, fit.intercept] == pytest.approx(np.polyfit(x, y, 1))
    spending_by_gender = train.groupby(
        (train.gender == "Male").astype(int).astype(str)
    ).spending_score
    means = outputs["level_means"].query("category == 'male'").dropna(subset="mean")
    assert columns_to_dict(means, "level", "mean") == pytest.approx(
        spending_by_gender.mean().dropna().to_dict()
    )
    curve = outputs["densities"].query("level == '1'").sort_values("x")
    assert np.trapezoid(curve.x * curve.density, curve.x) == pytest.approx(
        spending_by_gender.mean()["1"], rel=0.01
    )
    assert 0.8 * len(train) < outputs["ranges"].n.sum() <= len(train)


def test_flower_segments(run, rough_dir):
    result, outputs = run("flower_segments")
    feature_columns = list(flowers.FEATURE_COLUMNS)
    labels = result.set_index("row_id").cluster.dropna()
    flowers_pdf = query_frame("FROM flowers", rough_dir).set_index("row_id")
    points = laws.min_max_scale(flowers_pdf.loc[labels.index, feature_columns])
    scaled = outputs["scaled_train"].set_index("row_id").loc[labels.index]
    assert scaled.to_numpy() == pytest.approx(points.to_numpy())
    distances = laws.squared_distances(
        points, outputs["centres"].sort_values("cluster")[feature_columns]
    )
    assert distances.argmin(axis=1).tolist() == labels.tolist()
    inertia_by_k = columns_to_dict(outputs["inertia_curve"], "k", "inertia")
    assert len(inertia_by_k) == 10 and inertia_by_k[3] == pytest.approx(
        distances.min(axis=1).sum()
    )
