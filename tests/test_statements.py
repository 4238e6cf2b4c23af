"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from backpay.jobs import JOBS
from backpay.statements import has_sql_query, render_sql_query
from tests.mangling import fuzz_tables
from tests.support import assert_matches_sql, read_tables, write_tables

SQL_JOBS = [name for name in JOBS if has_sql_query(name)]

# Jobs with a separate code path for long sheets, skewed keys or large lookup tables.
SPLITTING = [
    "flatten_claim_reports",
    "profile_report_columns",
    "transform_kansas",
    "transform_ohio",
    "transform_south_carolina",
    "transform_utah",
    "transform_wisconsin",
    "merge_state_outputs",
    "decide_outcomes",
    "amount_summary_by_state",
    "link_employer_aliases",
    "distinct_raw_labels",
]

# Jobs that return fixed rows, or read back their own output, even when the input is empty.
JOBS_WITH_ROWS_ON_EMPTY_INPUT = [
    "amount_summary",
    "amount_histogram",
    "coverage_overall",
    "duration_summary",
    "felony_share",
    "felony_by_state",
    "paid_split",
    "recovery_by_state",
    "texas_payment_check",
    "report_totals",
    "national_analysis",
    "export_violations_csv",
    "refresh_changed_states",
    "link_employer_aliases",
    "stream_first_claims",
    "stream_intake_monitor",
    "transform_california",
]


class ParallelComparison:
    """Base class that runs a test class's selected jobs concurrently, since a single job leaves most cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, request, spark, tables):
        def run_job(job):
            return JOBS[job](spark, tables).toArrow()

        selected_jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.cls is cls
        ]
        with ThreadPoolExecutor(4) as pool:
            futures = {job: pool.submit(run_job, job) for job in selected_jobs}
            yield lambda job: assert_matches_sql(
                futures[job].result(), tables, render_sql_query(job)
            )
            pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def mangled_dir(small_data_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("mangled"), **fuzz_tables(read_tables(small_data_dir))
    )


class TestSuppliedTables(ParallelComparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, data_dir):
        return data_dir

    @pytest.mark.parametrize("job", SQL_JOBS)
    def test_job_matches_reference_sql(self, check, job):
        check(job)


class TestOddTablesInAnotherTimeZone(ParallelComparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, spark, mangled_dir):
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        yield mangled_dir
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    @pytest.mark.parametrize("job", SQL_JOBS)
    def test_job_matches_reference_sql(self, check, job):
        check(job)


class TestOddTablesTreatedAsLarge(ParallelComparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, mangled_dir, tiny_limits):
        return mangled_dir

    @pytest.mark.parametrize("job", SPLITTING)
    def test_job_matches_reference_sql(self, check, job):
        check(job)


class TestEmptyTables(ParallelComparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("job", JOBS_WITH_ROWS_ON_EMPTY_INPUT)
    def test_job_matches_reference_sql(self, check, job):
        check(job)
