"""Test that streaming results are consistent across micro-batch splits and failure recovery."""

import os
import shutil
from pathlib import Path

import pytest

from strataframe.cli import discover_jobs, main
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import (
    CUSTOMERS,
    LISTING_LINES,
    PROPERTIES,
    SALES,
    SOURCE_TABLES,
)
from strataframe.specifications import load_job_specifications
from strataframe.streaming.runner import TableOwnershipError, StreamRun
from tests import laws
from tests.comparing import assert_tables_equal, query_frame, run_sql, read_job_outputs

JOBS = discover_jobs()
ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}
OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def interrupted(spark, rough_dir, tmp_path):
    """Run a job on its first source file, then restart it with the rest as late-arriving files.

    The checkpoint's commit log is cleared between runs, so the first micro-batch is replayed.
    """

    def run_with_restart(name, streamed):
        def ignore_late_files(directory, filenames):
            return (
                sorted(filenames)[1:] if directory == streamed.path(rough_dir) else []
            )

        source_dir = shutil.copytree(
            rough_dir, str(tmp_path / "sources"), ignore=ignore_late_files
        )
        JOBS[name](spark, source_dir, str(tmp_path), ONE_FILE_PER_BATCH)
        commits_dir = tmp_path / name / "progress" / "commits"
        for commit in commits_dir.iterdir():
            commit.unlink()
        for file in sorted(Path(streamed.path(rough_dir)).iterdir())[1:]:
            os.utime(
                shutil.copy(file, streamed.path(source_dir)),
                (OLD_TIMESTAMP, OLD_TIMESTAMP),
            )
        result_df = JOBS[name](spark, source_dir, str(tmp_path), ONE_FILE_PER_BATCH)
        assert sorted(commit.name for commit in commits_dir.glob("[0-9]")) == [
            "0",
            "1",
            "2",
        ]
        return result_df

    return run_with_restart


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_enrich_sales", SALES),
        ("stream_latest_sales", SALES),
        ("stream_subgroup_tests", SALES),
        ("stream_column_profile", PROPERTIES),
        ("stream_delimited_ingest", LISTING_LINES),
    ],
)
def test_processes_rows_exactly_once_across_restart(
    interrupted, rough_dir, name, streamed
):
    assert_tables_equal(
        interrupted(name, streamed), run_sql(load_job_specifications()[name], rough_dir)
    )


def test_only_uncommitted_files_are_pending(spark, rough_dir, tmp_path):
    source_dir = str(tmp_path / "new [1] 100%")
    name = "stream_latest_sales"
    sales_dir = Path(SALES.path(source_dir))
    parts = sorted(Path(SALES.path(rough_dir)).iterdir())
    sales_dir.mkdir(parents=True)
    run = StreamRun.of(spark, name, source_dir, str(tmp_path), ONE_FILE_PER_BATCH)

    def list_pending_files():
        file_rows = (
            run.pending(SALES).selectExpr("input_file_name()").distinct().collect()
        )
        return sorted(Path(row[0]).name for row in file_rows)

    for part in parts[:2]:
        shutil.copy(part, sales_dir)
    os.utime(sales_dir / parts[0].name, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert list_pending_files() == [part.name for part in parts[:2]]
    run.append(run.arriving(SALES), "copied")
    assert list_pending_files() == []
    os.utime(shutil.copy(parts[2], sales_dir), (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert list_pending_files() == [parts[2].name]
    (tmp_path / name / "progress" / "commits" / "1").unlink()
    assert list_pending_files() == [part.name for part in parts[1:]]


def test_reading_upserted_table_returns_all_rows(spark, interrupted, tmp_path, capsys):
    result_df = interrupted("stream_latest_sales", SALES)
    table_dir = str(tmp_path / "stream_latest_sales" / "latest_sales")
    assert_tables_equal(SavedTable(spark, table_dir).read(), result_df)
    main(["show", table_dir, "--rows=100000"])
    assert capsys.readouterr().out.count("|\n") == result_df.count() + 1


@pytest.mark.parametrize("name", ["stream_latest_sales", "stream_enrich_sales"])
def test_rejects_new_checkpoint_for_existing_table(spark, rough_dir, tmp_path, name):
    JOBS[name](spark, rough_dir, str(tmp_path / "old"))
    shutil.copytree(
        tmp_path / "old", tmp_path / "new", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(TableOwnershipError):
        JOBS[name](spark, rough_dir, str(tmp_path / "new"))


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_empty_source_returns_no_rows(spark, tmp_path, name):
    for table in SOURCE_TABLES.values():
        Path(table.path(tmp_path)).mkdir()
    assert JOBS[name](spark, str(tmp_path)).collect() == []


def test_outlier_bounds_are_not_refitted_on_restart(interrupted, rough_dir):
    outliers_pdf = interrupted("stream_outlier_scores", SALES).toPandas()
    first_batch_pdf = query_frame(
        f"FROM '{SALES.path(rough_dir)}/part-0.parquet'", rough_dir
    )
    q1, q3 = first_batch_pdf.logerror.quantile([0.25, 0.75])
    errors = query_frame("${sales}", rough_dir).logerror
    distances = (errors - errors.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))).abs()
    assert sorted(outliers_pdf.logerror_outlier) == pytest.approx(
        sorted(distances[distances > 0])
    )


def test_clustering_model_is_not_refitted_on_restart(
    spark, interrupted, rough_dir, tmp_path
):
    assignments_pdf = interrupted("stream_segment_assignment", CUSTOMERS).toPandas()
    customers_pdf = query_frame("FROM mall_customers", rough_dir)
    assert sorted(assignments_pdf.customer_id) == sorted(customers_pdf.customer_id)
    output_dir = tmp_path / "stream_segment_assignment"
    assert len(list((output_dir / "model").iterdir())) == 1
    model = read_job_outputs(spark, output_dir)["model"].set_index("feature")
    points = ((assignments_pdf[model.index] - model.origin) / model.unit).dropna()
    expected_clusters = laws.squared_distances(
        points, list(zip(*model.centres))
    ).argmin(axis=1)
    assert assignments_pdf.cluster.dropna().tolist() == expected_clusters.tolist()
