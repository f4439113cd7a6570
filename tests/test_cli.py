import json
from datetime import date

import pytest

from careloom import HospitalSource, Warehouse
from careloom.cli import QUERIES, build_parser, main
from careloom.streaming.loads import CURRENT_STAYS
from tests.comparison import collect_sorted_rows


def run_cli(*args):
    main([str(arg) for arg in args])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        run_cli("--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_using_parameter_types():
    argv = "length_of_stay_model --source-dir s --score-from 2023-05-01 --blocklist P S".split()
    options = build_parser().parse_args(argv)
    assert (options.score_from, options.blocklist) == (date(2023, 5, 1), [["P", "S"]])


def test_land_ingests_starter_mappings_without_other_inputs(spark, tmp_path):
    run_cli("land", "--source-dir", tmp_path, "--starter-mappings")
    mappings = collect_sorted_rows(HospitalSource(spark, tmp_path)["code_mappings"])
    assert len(set(mappings)) == 42
    assert ("\N{MICRO SIGN}mol/L", "LV_UNITS", 8749, "UCUM") in mappings


def test_report_is_written_to_output_dir(spark, small_dir, tmp_path):
    run_cli(
        "demographic_conflicts",
        "--source-dir",
        small_dir,
        "--output-dir",
        tmp_path / "report",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "idpat"
    ) == [("P1",), ("P2",)]


def test_stream_processes_available_data_and_exits(spark, small_dir, tmp_path):
    HospitalSource(spark, small_dir)["rss"].write.parquet(
        str(tmp_path / "inbox" / "rss")
    )
    dir_args = ["--inbox-dir", tmp_path / "inbox", "--source-dir", small_dir]
    run_cli("stream", "current_stays", *dir_args, "--target-dir", tmp_path / "target")
    assert (
        CURRENT_STAYS.read(Warehouse(spark, tmp_path / "target").latest()).count() == 5
    )
