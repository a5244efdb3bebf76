"""Tests for the command-line interface."""

import pytest

from tests.rows import collect_sorted, write_tables
from tillroll import cli


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(
        tmp_path / "tables",
        order_log=[(1, 7, 500, "2017-03-01"), (2, 7, 60, "2017-03-01")],
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_report(folder, capsys):
    cli.main(["rfm_scores", "--data-dir", folder])
    assert "LOST" in capsys.readouterr().out
    cli.main(["rfm_scores", "--data-dir", folder, "--as-of", "2017-03-02"])
    assert "REGULAR" in capsys.readouterr().out


def test_ingests_csv_export_files(spark, warehouse, tmp_path):
    # The third record's price is deliberately malformed.
    lines = [
        "id_o;user_id;price;o_date",
        "1;7;120,5;01.02.2016",
        "2;7;9000;01.02.2016",
        '3;7;"1\n2";01.02.2016',
    ]
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text("\r\n".join(lines))
    cli.main(
        [
            "ingest_export_files",
            "--text-path",
            str(csv_path),
            "--output-dir",
            warehouse.root,
            "--multiline",
        ]
    )
    assert collect_sorted(warehouse.read("export_orders"), "order_id", "price") == [
        (1, 120.5)
    ]
    assert collect_sorted(warehouse.read("export_rejected"), "id_o", "reason") == [
        (3, "bad_price")
    ]


def test_job_writes_to_specified_output_paths(spark, folder, warehouse, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "cohort_revenue_job",
            "--data-dir",
            folder,
            "--output-dir",
            warehouse.root,
            "--to-parquet",
            result_path,
        ]
    )
    assert (
        collect_sorted(spark.read.parquet(result_path))
        == collect_sorted(warehouse.read("cohort_revenue"))
        == [("201703", "201703", 500)]
    )


@pytest.mark.parametrize(
    ("command", "options", "before", "after"),
    [
        ("rfm_report_job", "--fair-recency-days 400", "LOST", "REGULAR"),
        ("rfm_scores", "--vip-codes 333,111", "LOST", "VIP"),
        ("lifecycle_segments", "--new-days 200", "lost", "new"),
        ("cohort_revenue", "--min-price 10", "500.00", "560.00"),
        ("next_month_forecast --month 2017-04-01", "--uplift 0.5", "NULL", "22500.00"),
    ],
)
def test_threshold_options_change_output(
    folder, capsys, command, options, before, after
):
    cli.main([*command.split(), "--data-dir", folder])
    default_output = capsys.readouterr().out
    assert before in default_output and after not in default_output
    cli.main([*command.split(), "--data-dir", folder, *options.split()])
    assert after in capsys.readouterr().out


def test_archive_repair_applies_only_requested_corrections(spark, warehouse, tmp_path):
    csv_path = tmp_path / "archive.csv"
    csv_path.write_text(
        "id_o;user_id;price;o_date\r\n1155915;7;-5;01.02.2016\r\n2;7;-5;01.02.2016"
    )
    command = [
        "repair_archive_files",
        "--text-path",
        str(csv_path),
        "--output-dir",
        warehouse.root,
    ]
    cli.main([*command, "--price-fixes", "2=700"])
    assert collect_sorted(warehouse.read("archive"), "order_id", "price") == [(2, 700)]
    with pytest.raises(SystemExit, match="all of the --gap options"):
        cli.main([*command, "--gap-first", "2018-12-28"])
