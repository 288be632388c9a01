"""The command-line runner writes a job's result."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.__main__ import available_jobs, main


def test_cli_writes_result(spark, tmp_path):
    assert "overview_report" in available_jobs() and "segmentation_report" in available_jobs()
    out = str(tmp_path / "sellers")
    assert main(["seller_performance", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["seller_id", "total_sales", "review_score"]
