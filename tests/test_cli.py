import pytest

from ridelake import cli, schemas
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    distinct_trips,
    collect_sorted,
    trip,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code and combined stdout/stderr."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args) -> tuple[int, str]:
        return cli.main([str(arg) for arg in args]), "".join(capsys.readouterr())

    return run_command


def test_cli_ingests_applies_reissues_and_trains_model_end_to_end(spark, run, tmp_path):
    lake_dir = tmp_path / "lake"
    source_dir = tmp_path / "publisher"
    zones_csv = tmp_path / "zones.csv"
    write_parquet(source_dir / JANUARY.filename, [trip(), trip()])
    write_parquet(
        tmp_path / "reissued.parquet",
        distinct_trips(3, FEBRUARY),
        schemas.REISSUED_TRIPS,
    )
    write_parquet(lake_dir / "raw" / MARCH.folder / MARCH.filename, [trip(MARCH)])
    zones_csv.write_text("LocationID,Borough,Zone,service_zone\n1,North,Harbour,Core\n")

    steps = [
        (["import-zones", lake_dir, zones_csv], ""),
        (
            ["refresh", lake_dir, source_dir, 2024, 1],
            "2024-01 outcome=DONE raw_rows=2 curated_rows=1",
        ),
        (
            ["apply-reissues", lake_dir, tmp_path / "reissued.parquet"],
            "2024-02 status=CURATED",
        ),
        (["backfill", lake_dir], "2024-03 status=CURATED"),
        (["update-marts", lake_dir], "merged: 2024-03"),
        (["compact", lake_dir], "files_after=1"),
        (["summary", lake_dir], "curated"),
        (["explore", lake_dir, "2024-01"], "Harbour"),
        (["train", lake_dir, "fares", "first"], "mean_absolute_error"),
        (["score", lake_dir, "fares", "first", "2024-02"], "predicted_fare"),
    ]
    for args, expected in steps:
        exit_code, output = run(*args)
        assert exit_code == 0 and expected in output, args
    assert collect_sorted(
        spark.read.parquet(f"{lake_dir}/output/platform_by_year"), "total_trips"
    ) == [(5,)]
    assert "already a model" in run("train", lake_dir, "fares", "first")[1]


def test_failed_commands_print_reason_and_exit_nonzero(run, lake, tmp_path):
    failure_cases = [
        (["refresh", lake.root, tmp_path, 2024, "May"], "NOT_INTEGER"),
        (["refresh", lake.root, tmp_path / "nothing", 2024, 5], "NOT_PUBLISHED"),
        (["backfill", lake.root, "2024-05"], "no raw rows"),
        (["build-marts", lake.root], "no curated table"),
    ]
    for args, reason in failure_cases:
        exit_code, output = run(*args)
        assert exit_code == 1 and reason in output, args


def test_query_writes_output_only_to_new_directory(spark, run, small_data, tmp_path):
    args = ["query", "hour_histogram", small_data, "--output", tmp_path / "hours"]
    assert [run(*args)[0], run(*args)[0]] == [0, 1]
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24
