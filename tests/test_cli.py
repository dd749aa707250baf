"""The command line lists reports and runs one into a Parquet folder."""

import pytest

from lojastar.__main__ import main, report_names, report_parameters
from lojastar.sources.lake import Lakehouse


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == report_names() and "region_summary" in printed and "_lake" not in printed


def test_report_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "regions")
    assert main(["report", "region_summary", "--feeds", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["region", "revenue", "profit", "sales"]


def test_report_parameters_take_the_types_of_the_report():
    found = report_parameters("dashboard_report", ["first_date=2025-03-01", "regions=Sul,Norte", "k=3"])
    assert found == {"first_date": "2025-03-01", "regions": ["Sul", "Norte"], "k": 3}
    assert report_parameters("fact_freshness", ["max_age_hours=1.5"]) == {"max_age_hours": 1.5}
    for wrong in ("size=3", "k"):
        with pytest.raises(ValueError, match="dashboard_report takes first_date"):
            report_parameters("dashboard_report", [wrong])


def test_reports_read_a_stored_warehouse(spark, tmp_path):
    fact = spark.sql(
        "SELECT id AS sale_id, id AS customer_id, 1L AS product_id, 1L AS store_id, 20250101 AS date_id, 1 AS quantity, 'Pix' AS payment_method,"
        " CAST(10 * id AS decimal(18,2)) AS net_amount, CAST(id AS decimal(18,2)) AS profit, TIMESTAMP_NTZ'2025-01-01 10:00:00' AS sale_timestamp FROM range(1, 5)"
    )
    Lakehouse(spark, str(tmp_path / "lake")).overwrite(fact, "gold", "fact_sales")
    out = str(tmp_path / "out")
    assert main(["report", "customer_rfm_scores", "--warehouse", str(tmp_path / "lake"), "--set", "as_of=2025-01-02", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
