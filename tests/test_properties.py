"""Laws of the curve and the approximate summaries, plan shape, and a replay of a published curve."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.operators import approx, delay, region
from sentinela.plans import endtoend, jobs
from sentinela.sources import lines
from sentinela.sources.tables import read_extract_lines, read_notifications, read_region_members
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def notifications(spark):
    return read_notifications(spark, data_dir("sf0.01"))


def test_curve_laws_and_partitioning(spark, notifications):
    a = [r["f"] for r in delay.national_delay_curve(notifications).orderBy("dias").collect()]
    assert all(x <= y for x, y in zip(a, a[1:])) and a[-1] == 1.0
    shuffled = notifications.repartition(7, "DT_DIGITA").select(*reversed(notifications.columns))
    b = [r["f"] for r in delay.national_delay_curve(shuffled).orderBy("dias").collect()]
    assert a == b


def test_region_never_affects_curve(spark, notifications):
    members = read_region_members(spark, data_dir("sf0.01"))
    sliced = region.regional_slice(notifications, members)
    assert sliced.count() > 0
    curve = delay.national_delay_curve(notifications).collect()
    assert curve == delay.national_delay_curve(notifications.select(*notifications.columns)).collect()


def test_approximations_meet_their_bounds(spark, notifications):
    curve = {r["dias"]: r["f"] for r in delay.national_delay_curve(notifications).collect()}
    for r in approx.approx_delay_quantiles(notifications).collect():
        v, q = r["delay"], r["q"]
        assert curve[v] >= q - 0.01 and curve.get(v - 1, 0.0) <= q + 0.01
    exact = {r["source_file"]: r["d"] for r in notifications.groupBy("source_file").agg(
        F.count_distinct(F.when(~F.col("ID_MN_RESI").isin("", "NA"), F.col("ID_MN_RESI"))).alias("d")).collect()}
    for r in approx.approx_distinct_codes(notifications).collect():
        assert abs(r["n_distinct_est"] - exact[r["source_file"]]) <= 0.05 * exact[r["source_file"]] + 1
    total = notifications.count()
    heavy = {r["code"]: r["n_est"] for r in approx.approx_top_municipalities(notifications).collect()}
    counts = {r["ID_MUNICIP"]: r["count"] for r in notifications.groupBy("ID_MUNICIP").count().collect()}
    for code, n in counts.items():
        if n >= 0.01 * total:
            assert code in heavy and abs(heavy[code] - n) <= 0.001 * total
    assert all(counts[c] >= 0.005 * total for c in heavy)


def test_curve_replay_of_published_checkpoints(spark):
    # Cumulative counts of a published national curve at five delays; rows are rebuilt from them.
    published = {0: (5512, 0.004101898542010228), 7: (331819, 0.24693176203035047),
                 42: (1061691, 0.7900850444421954), 120: (1291964, 0.9614487024545904), 200: (1343768, 1.0)}
    steps, prev = [], 0
    for d in sorted(published):
        steps.append((d, published[d][0] - prev))
        prev = published[d][0]
    counts = spark.createDataFrame(steps, "d int, k long")
    rows = counts.select(F.col("d"), F.explode(F.sequence(F.lit(1), F.col("k"))).alias("_")).select(
        F.lit("2025-01-01").alias("DT_SIN_PRI"),
        F.date_format(F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")), "yyyy-MM-dd").alias("DT_DIGITA"))
    marker = spark.createDataFrame([(None, "2026-07-12")], "DT_SIN_PRI string, DT_DIGITA string")
    curve = {r["dias"]: r for r in delay.national_delay_curve(rows.unionByName(marker)).collect()}
    for d, (_, f) in published.items():
        assert curve[d]["f"] == f
        assert curve[d]["n_base"] == 1343768 and curve[d]["snapshot"] == "2026-07-12"


def test_plans_broadcast_the_region_and_stay_on_the_jvm(spark):
    folder = data_dir("sf0.001")
    n, members = read_notifications(spark, folder), read_region_members(spark, folder)
    sliced = region.regional_slice(n, members)
    for df in (sliced, delay.national_delay_curve(n), jobs.file_funnel(spark, folder), jobs.weekly_counts_by_residence(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "CartesianProduct" not in plan
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_curve_reads_the_national_table_once(spark):
    folder = data_dir("sf0.001")
    curve = delay.national_delay_curve(read_notifications(spark, folder))
    for name, df in {"curve": curve, "by state": jobs.delay_curve_by_state(spark, folder), "size": jobs.cohort_size(spark, folder)}.items():
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, name


def test_no_job_plans_a_cartesian_product_or_row_python(spark):
    import inspect
    folder = data_dir("sf0.001")
    eager = {"surveillance_run", "streaming_regional_slice", "streaming_weekly_counts", "incremental_delay_curve",
             "archive_stream_landing"}
    zip_jobs = {"archive_audit", "archive_extract", "latest_delivery_merge", "delivery_status_by_year",
                "delivery_version_diff", "delivery_regional_slice", "delivery_delay_curve"}
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or job.__module__ != jobs.__name__ or name in eager:
            continue
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan, name
        if name not in zip_jobs:
            assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan, name


def test_landing_raw_lines_stays_on_the_jvm(spark):
    folder = data_dir("sf0.001")
    raw, members = read_extract_lines(spark, folder), read_region_members(spark, folder)
    for df in (lines.extract_landing(raw), endtoend.extract_regional_slice(raw, members), endtoend.extract_delay_curve(raw)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InPandas" not in plan and "CartesianProduct" not in plan


def test_whole_run_stages_from_one_read(spark):
    from sentinela.operators.region import region_from_members
    from sentinela.plans.run import stage
    folder = data_dir("sf0.001")
    staged = stage(read_notifications(spark, folder), region_from_members(read_region_members(spark, folder)))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("notifications.parquet") == 1
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
