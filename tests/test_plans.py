"""Physical plans: no Python outside page parsing, bounded broadcasts, top-k
without a global sort, and filters pushed to the scan."""

from epiboard.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_queries_stay_in_the_jvm(spark, sf001):
    for job in (jobs.national_daily_job, jobs.imported_daily_job, jobs.latest_case_reports_job,
                jobs.supply_ledger_job, jobs.late_case_reports_job, jobs.case_feed_from_pages_job):
        p = plan(job(spark, sf001))
        assert "PythonEval" not in p and "ArrowEval" not in p and "MapInArrow" not in p, job


def test_latest_day_is_broadcast_and_top_k_is_not_a_global_sort(spark, sf001):
    p = plan(jobs.imported_top10_job(spark, sf001))
    assert "BroadcastExchange" in p or "BroadcastHashJoin" in p
    assert "TakeOrderedAndProject" in p


def test_as_of_filter_reaches_the_scan(spark, sf001):
    df = jobs.supply_ledger_as_of_job(spark, sf001)
    explained = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(msg_time), LessThanOrEqual(msg_time" in explained


def test_scan_reads_only_needed_columns(spark, sf001):
    explained = jobs.log_offset_gaps_job(spark, sf001)._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "value" not in explained.split("ReadSchema:")[1].split("\n")[0]
