import json

import pytest

from strataframe.cli import discover_jobs, main
from strataframe.sources.tables import CUSTOMERS
from tests.comparing import assert_tables_equal


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == sorted(discover_jobs())


def test_run_writes_results_and_show_prints_them(spark, source_dir, tmp_path, capsys):
    path_args = ["--source", source_dir, "--output", str(tmp_path)]
    main(["run", "table_null_rates", "delimited_scan", *path_args])
    null_rates_path, _ = capsys.readouterr().out.split()
    assert (tmp_path / "delimited_scan" / "bad_lines").is_dir()
    main(["show", null_rates_path])
    assert "mall_customers" in capsys.readouterr().out


def test_fetch_is_idempotent(spark, source_dir, database_url, tmp_path, capsys):
    customers_df = CUSTOMERS.read(spark, source_dir)
    customers_df.write.jdbc(database_url, "customers")
    connection_file = tmp_path / "database.json"
    connection_file.write_text(json.dumps({"url": database_url}))
    options = [
        f"--connection={connection_file}",
        f"--source={tmp_path}",
        "--remote-name=customers",
    ]
    for expected_prefix in ("Fetched", "Already there"):
        main(["fetch", "mall_customers", *options])
        assert capsys.readouterr().out.startswith(expected_prefix)
    assert_tables_equal(CUSTOMERS.read(spark, str(tmp_path)), customers_df)


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--source", "in", "--output", "out"])
