"""Plan shape: clean transforms stay narrow, no Cartesian products, scans are pruned."""

import os

from creasekit import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_unnesting_does_not_shuffle_beyond_first_loaded_choice(spark, data_root):
    s = jobs.star(spark, os.path.join(data_root, "sf0.001"))
    for df in (s.deliveries, s.players, s.per_ball):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 1
        # Documents of matches with one raw row pass without a sort or a shuffle.
        alone = plan[plan.index("Union"):plan.index("SortAggregate")]
        assert "LeftAnti" in alone and "hashpartitioning" not in alone and "Sort " not in alone
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_match_detail_never_reads_innings(spark, data_root):
    s = jobs.star(spark, os.path.join(data_root, "sf0.001"))
    df = s.matches.select("match_type_number", "venue")
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scans and all("innings" not in line for line in scans)


def test_reports_have_no_cartesian_products(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("delivery_names_not_in_squad", "batting_summary", "bowling_summary", "head_to_head",
                 "fact_match_corrected", "fact_delivery_corrected"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
