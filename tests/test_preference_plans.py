"""How the preference model moves rows; all ratings are made up for the tests."""

from __future__ import annotations

from reelstat.operators import preference
from reelstat.session import settings
from tests.test_sweeps import made_up


def test_preferences_shuffle_rows_by_user_once(spark):
    rows, keys = made_up(spark)
    stats = preference.residual_stats(rows, keys, 2.7)
    with preference.users_together(spark), settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = preference.predict_preferences(rows, keys, stats)._jdf.queryExecution().executedPlan().toString()
    top = plan[: plan.index("REPARTITION_BY_COL")]
    assert "SortMergeJoin" in top and "Exchange hashpartitioning" not in top.rsplit("\n", 1)[0]
