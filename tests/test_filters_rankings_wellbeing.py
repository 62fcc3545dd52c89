import pytest
from conftest import SF
from tasklens.plans import jobs


def test_insights_report_agrees_with_parts(spark):
    rep = jobs.insights_report(spark, SF).toPandas()
    diff = jobs.insight_difficulty(spark, SF).toPandas().set_index("user_id")
    for _, r in rep[rep.finding == "best_difficulty"].iterrows():
        assert int(r.subject) == diff.loc[r.user_id, "best_difficulty"]
        assert abs(r.value - diff.loc[r.user_id, "best_pct"]) < 1e-9
    assert rep.groupby(["user_id", "finding"]).size().max() == 1
