"""Every report with an equivalent SQL query matches DuckDB on both the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from geoterms.plans import inspection, maintenance
from geoterms.plans.catalog import standard_reports
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

SQL_CHECKED_REPORTS = {
    name: report for name, report in standard_reports().items() if report.check_sql
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected reports concurrently in separate sessions, since a single report leaves most cores idle."""

    def run_report(name, folder):
        return SQL_CHECKED_REPORTS[name].run(spark.newSession(), folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    report_keys = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_report, *key) for key in report_keys}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_CHECKED_REPORTS)
def test_report_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, SQL_CHECKED_REPORTS[name].check_sql)
    assert expected.num_rows > 0
    assert_same_rows(results[name, data_dir].result(), expected)


@pytest.mark.parametrize(
    "report", [maintenance.layout_by_day, inspection.layout_report]
)
def test_daily_reports_match_reference_sql_except_for_file_counts(
    spark, data_dir, report
):
    report_df = report(spark, data_dir)
    assert_same_rows(
        report_df.drop("file_count"), run_sql(data_dir, maintenance.DAY_CONTENTS_SQL)
    )
    assert min(collect_sorted_rows(report_df.select("file_count"))) >= (1,)
