import pytest

from patronage import cli
from patronage.plans import common_sql, retention_sql
from tests.support import assert_matches_sql


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert f"usage: patronage {job_name}" in capsys.readouterr().out


def test_country_and_snapshot_options_are_applied(spark, odd_source, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "rfm_metrics",
            odd_source,
            "--country",
            "France",
            "--snapshot",
            "2012-03-01",
            "--save",
            output_path,
        ]
    )
    france_lines_sql = common_sql.CLEANED_LINES.replace("United Kingdom", "France")
    assert_matches_sql(
        spark.read.parquet(output_path),
        common_sql.customer_metrics_sql(france_lines_sql, "DATE '2012-03-01'"),
        odd_source,
    )


def test_writes_tables_to_catalog_and_prints_reports(
    spark, odd_source, tmp_path, capsys
):
    cli.main(
        [
            "cohort_retention",
            odd_source,
            "--profile",
            "strict",
            "--target",
            str(tmp_path),
            "--catalog",
            "typed",
        ]
    )
    assert "Report retention_preview:" in capsys.readouterr().out
    assert_matches_sql(
        spark.table("typed.cohort_retention"),
        retention_sql.STRICT_RETENTION_CELLS,
        odd_source,
    )
