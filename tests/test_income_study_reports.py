"""The income study writes every report; each must equal its standalone job."""

import os

import pytest

from compare import compare
from padron.plans import income
from padron.session import output_path

REPORTS = {
    "summary": income.run_income_numeric_summary,
    "sex_level_counts": income.run_sex_level_counts,
    "income_histogram": income.run_income_histogram,
    "age_histogram": income.run_age_histogram,
    "boxplot_by_education": income.run_income_boxplot_by_education,
    "boxplot_by_sex": income.run_income_boxplot_by_sex,
    "boxplot_outliers": income.run_income_boxplot_outliers,
    "density_by_sex": income.run_income_density_by_sex,
    "correlation_matrix": income.run_income_correlation_matrix,
    "target_correlations": income.run_income_target_correlations,
    "model_coefficients": income.run_income_ols_coefficients,
    "model_fit": income.run_income_ols_fit_statistics,
}


@pytest.fixture(scope="module")
def written(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    income.run_income_study(spark, data_dir).count()
    return data_dir, output_path(spark, "income_study")


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_written_report_equals_its_job(spark, written, report):
    data_dir, base = written
    stored = spark.read.parquet(f"{base}/{report}")
    job = REPORTS[report](spark, data_dir)
    assert stored.columns == job.columns
    assert compare(stored.collect(), job.collect(), job.columns) is None
