"""Test the CLI in-process using the shared Spark session."""

from datetime import date

from slotflow import read_table
from slotflow.cli import main
from slotflow.warehouse.loads import INCREMENTAL_LOADERS
from tests.builders import make_booking, make_weather_reading, write_raw
from tests.comparison import assert_rows_equal

SETTINGS_TOML = """
start_date = 2023-06-14
opening_time = 09:00:00
court_numbers = [1]
winter_breaks = [[2023-06-14, 2023-06-14]]
"""


def test_run_uses_config_file(spark, sources, tmp_path):
    (tmp_path / "club.toml").write_text(SETTINGS_TOML)
    source_dir = sources(court_usage=[make_booking("09:00", "10:00")])
    output_dir = str(tmp_path / "stats")
    options = [
        "--config",
        str(tmp_path / "club.toml"),
        "--as-of",
        "2023-06-15",
        "--output",
        output_dir,
    ]
    assert (
        main(["run", "fct_daily_court_stats", "--source-dir", source_dir, *options])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("reservation_date", "available_minutes"),
        [(date(2023, 6, 15), 840)],
    )


def test_land_refresh_and_query_end_to_end(spark, tmp_path, target_dir, capsys):
    venue_dir = tmp_path / "files" / "venue=3"
    raw_dir = str(tmp_path / "raw")
    venue_dir.mkdir(parents=True)
    (venue_dir / "june.csv").write_text("datetime,temp\n2023-06-15T09:00:00,21.5\n")
    assert (
        main(
            [
                "land",
                "weather_data",
                "--source-dir",
                str(venue_dir.parent),
                "--target-dir",
                raw_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh",
                "--source-dir",
                raw_dir,
                "--target-dir",
                target_dir,
                "--only",
                "fct_weather",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "--target-dir",
                target_dir,
                "SELECT venue_id * temperature FROM fct_weather",
            ]
        )
        == 0
    )
    assert "64.5" in capsys.readouterr().out
    large_result_query = (
        "SELECT explode(sequence(1, 500)) FROM fct_weather WHERE month = '2023-06-01'"
    )
    assert (
        main(
            [
                "sql",
                "--target-dir",
                target_dir,
                large_result_query,
                "--output",
                str(tmp_path / "all"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 500
    assert main(["test", "--target-dir", target_dir]) == 1


def test_strict_build_exits_nonzero_on_data_test_failure(sources, target_dir, capsys):
    source_dir = sources(coaches=[{"coach_id": "C1"}] * 2)
    command = [
        "build",
        "--source-dir",
        source_dir,
        "--target-dir",
        target_dir,
        "--only",
        "dim_coaches",
    ]
    assert main(command) == 0
    assert main([*command, "--strict"]) == 1
    assert "not built: dim_coaches" in capsys.readouterr().err


def test_streams_process_available_data_and_stop(spark, sources, tmp_path, target_dir):
    inbox = tmp_path / "inbox"
    sale = {
        "transaction_id": "S1",
        "product_id": "P1",
        "transaction_date": date(2023, 6, 15),
    }
    write_raw(
        inbox / "weather_data/1.parquet",
        "weather_data",
        [make_weather_reading("2023-06-15T09:00:00", precip=3.0)],
    )
    write_raw(inbox / "sales_transactions/1.parquet", "sales_transactions", [sale])
    dir_args = ["--inbox-dir", str(inbox), "--target-dir", target_dir]
    source_dir = sources(products=[{"product_id": "P1", "category": "Balls"}])
    assert main(["stream", "rain_spells", *dir_args]) == 0
    assert main(["stream", "shop_revenue", *dir_args, "--source-dir", source_dir]) == 0
    assert_rows_equal(
        read_table(spark, f"{target_dir}/rain_spells").select("wet_hours"), [(1,)]
    )
    assert_rows_equal(
        read_table(spark, f"{target_dir}/shop_revenue"),
        [(date(2023, 6, 12), "Balls", 1, 0)],
    )


def test_drift_reports_missing_rows_and_backfill_inserts_them(
    sources, target_dir, capsys
):
    assert (
        main(
            [
                "build",
                "--source-dir",
                sources(),
                "--target-dir",
                target_dir,
                "--only",
                *INCREMENTAL_LOADERS,
            ]
        )
        == 0
    )
    source_dir = sources(weather_data=[make_weather_reading("2023-06-15T09:00:00")])
    assert main(["drift", "--source-dir", source_dir, "--target-dir", target_dir]) == 0
    assert (
        "|fct_weather|2023-06-01|0|1|0|0|1|0|true|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert (
        main(
            [
                "backfill",
                "2023-06-15",
                "2023-06-15",
                "--source-dir",
                source_dir,
                "--target-dir",
                target_dir,
            ]
        )
        == 0
    )
    assert "|fct_weather|7|2023-06-15|1|0|0|1|0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_lands_large_file_and_runs_source_tests(spark, sources, tmp_path, target_dir):
    (tmp_path / "all.csv").write_text("venue_id,datetime\n3,2023-06-15T09:00:00\n")
    assert (
        main(
            [
                "land",
                "weather_data",
                "--large-file",
                str(tmp_path / "all.csv"),
                "--target-dir",
                target_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(
        read_table(spark, f"{target_dir}/weather_data").select("venue_id"), [(3,)]
    )
    assert (
        main(
            [
                "test-sources",
                "--source-dir",
                sources(coaches=[{}]),
                "--target-dir",
                target_dir,
            ]
        )
        == 1
    )


def test_unreadable_file_exits_nonzero_and_infer_lands_unknown_source(
    spark, tmp_path, target_dir, capsys
):
    venue_dir = tmp_path / "exports/weather_data/venue=3"
    venue_dir.mkdir(parents=True)
    (venue_dir / "june.csv").write_text(
        "datetime,Observer\n2023-06-15T09:00:00,made up\n"
    )
    single_source_args, all_sources_args = (
        ["--source-dir", str(path), "--target-dir", target_dir]
        for path in venue_dir.parents[:2]
    )
    assert main(["land", "weather_data", *single_source_args, "--strict"]) == 0
    (venue_dir / "july.csv").touch()
    assert (
        main(["land", "weather_data", *single_source_args, "--strict"])
        == main(["reload", *all_sources_args])
        == 1
    )
    assert "july.csv: unreadable" in capsys.readouterr().err
    assert main(["infer", "readings", *single_source_args, "--drop", "Observer"]) == 0
    assert read_table(spark, f"{target_dir}/readings").columns[3:] == ["datetime"]


def test_deploy_requires_passing_tests_and_table_can_be_compacted(sources, target_dir):
    for timestamp, exit_code in (("2023-06-15T09:00:00", 0), ("unreadable", 1)):
        dir_args = [
            "--source-dir",
            sources(weather_data=[make_weather_reading(timestamp)]),
            "--target-dir",
            target_dir,
        ]
        assert main(["deploy", *dir_args, "--only", "fct_weather"]) == exit_code
    assert main(["compact", "fct_weather", "--target-dir", target_dir]) == 0
