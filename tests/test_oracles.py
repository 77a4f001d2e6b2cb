"""Each read-only job against a DuckDB statement of the same result."""

import pytest

from sample_tables import data_dir
from dimforge.operators import constraints, correction, dedup, keys, profile, reports, scd2
from dimforge.plans import jobs
from dimforge.sources import files
from oracle import assert_same, duckdb_result

CASES = [
    (jobs.run_lead_sale_summary, reports.LEAD_SALE_SUMMARY_SQL, False),
    (jobs.run_sales_metrics, reports.SALES_METRICS_SQL, False),
    (jobs.run_distinct_json_array, reports.SALE_ARRAYS_SQL, False),
    (jobs.run_leads_with_sales, reports.LEADS_WITH_SALES_SQL, False),
    (jobs.run_unmatched_sales, reports.UNMATCHED_SALES_SQL, False),
    (jobs.run_current_leads, reports.CURRENT_LEADS_SQL, False),
    (jobs.run_current_sales, reports.CURRENT_SALES_SQL, False),
    (jobs.run_elapsed_days, reports.ELAPSED_DAYS_SQL, False),
    (jobs.run_extract_snapshot, files.CURRENT_LEAD_ROWS_SQL, False),
    (jobs.run_leads_as_of, scd2.LEADS_VALID_AT_SQL, False),
    (jobs.run_history_integrity, scd2.HISTORY_INTEGRITY_SQL, False),
    (jobs.run_next_surrogate_key, keys.NEXT_SURROGATE_KEY_SQL, False),
    (jobs.run_rekey, keys.REKEYED_SALES_SQL, False),
    (jobs.run_allocate_keys, keys.ALLOCATED_KEYS_SQL, False),
    (jobs.run_latest_per_key, dedup.LATEST_PER_KEY_SQL, False),
    (jobs.run_drop_exact_duplicates, dedup.FIRST_OF_EXACT_REPEATS_SQL, False),
    (jobs.run_duplicate_keys, dedup.DUPLICATE_KEYS_SQL, False),
    (jobs.run_duplicate_rows, dedup.DUPLICATE_ROWS_SQL, False),
    (jobs.run_distinct_values, dedup.STATUS_FREQUENCIES_SQL, False),
    (jobs.run_sort_rows, profile.ROWS_BY_KEY_SQL, True),
    (jobs.run_head_rows, profile.FIRST_ROWS_SQL, True),
    (jobs.run_tail_non_null, profile.LAST_NON_NULL_CALL_TIMES_SQL, True),
    (jobs.run_key_history, profile.KEY_HISTORY_SQL, False),
    (jobs.run_non_blank_rows, correction.NON_BLANK_CALL_TIMES_SQL, False),
    (jobs.run_lookup_replace, correction.CALL_TIMES_LOOKED_UP_SQL, False),
    (jobs.run_normalize_for_load, constraints.HISTORY_FOR_TEXT_STORE_SQL, False),
    (jobs.run_cast_like, constraints.INTEGRAL_IDS_SQL, False),
    (jobs.run_fill_nulls_by_type, constraints.TEXT_FILLED_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    d = data_dir(scale)
    assert_same(job(spark, d), duckdb_result(d, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_job_matches_sql_on_odd_rows(spark, job, sql, ordered):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, d), duckdb_result(d, sql), ordered=ordered)
