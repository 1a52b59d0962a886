"""Jobs leave a table of their measures beside their outputs."""

import pytest
from tablewise.plans import flowers, ratings


def _report(spark, out):
    return {r["measure"]: r["value"] for r in spark.read.parquet(f"{out}/report").collect()}


def test_ingest_reports_count_every_line(spark, sf0001, tmp_path):
    for name, job in (("rating", ratings.rating_lines_ingest), ("flower", flowers.flower_lines_ingest)):
        out = str(tmp_path / name)
        rows = job(spark, sf0001, out_dir=out).count()
        found = _report(spark, out)
        lines = spark.read.parquet(f"{sf0001}/{name}_lines.parquet").count()
        assert found["valid"] == rows
        assert found["valid"] + found["invalid"] + found.get("headers", 0) == lines


def test_recommender_reports_its_validation_error(spark, sf0001, tmp_path):
    ratings.match_recommender_job(spark, sf0001, out_dir=str(tmp_path / "r"))
    found = _report(spark, tmp_path / "r")
    expected = ratings.als_validation_rmse(spark, sf0001).first()
    assert found["rmse"] == pytest.approx(expected["rmse"], rel=1e-3)
    assert 0 < found["coverage"] <= 1
    assert found["n_train"] > found["n_validation"] > 0
