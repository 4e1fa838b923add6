"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

import contextlib
import io
import os

from tidemark.plans import analytics


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_no_python_or_cartesian_in_analytics(spark, sf001):
    for name in ("news_signals", "daily_poc", "moving_average", "volume_profile", "resample_bars",
                 "join_news_bars", "sma_frame_flips", "late_ticks", "duplicate_ticks", "coverage_report",
                 "headline_trend_at_publication", "poc_value_area"):
        text = plan_text(getattr(analytics, name)(spark, sf001))
        for banned in BANNED:
            assert banned not in text, (name, banned)


def read_schemas(text):
    return [line.split("ReadSchema:", 1)[1].strip() for line in text.splitlines() if "ReadSchema:" in line]


def test_scans_read_only_needed_columns(spark, sf001):
    poc = read_schemas(plan_text(analytics.daily_poc(spark, sf001)))
    assert poc and all("open" not in s and "high" not in s for s in poc)
    sma = read_schemas(plan_text(analytics.moving_average(spark, sf001)))
    assert sma and all("volume" not in s for s in sma)


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(analytics.trailing_bars(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(ts" in p and "LessThanOrEqual(ts" in p for p in pushed)
    text = plan_text(analytics.daily_poc(spark, sf001))
    assert any("GreaterThanOrEqual(ts" in line for line in text.splitlines() if "PushedFilters" in line)


def window_nodes(df):
    """(expressions, partition keys) of every Window node in the physical plan."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    nodes = []
    for line in plan.splitlines():
        body = line.split("Window [", 1)
        if len(body) == 2 and "WindowGroupLimit" not in line:
            exprs, rest = body[1].rsplit("], [", 2)[0], body[1].rsplit("], [", 2)
            nodes.append((exprs, rest[1]))
    return nodes


def test_frame_windows_are_per_ticker_and_day(spark, sf001):
    nodes = window_nodes(analytics.news_signals(spark, sf001))
    frames = [keys for exprs, keys in nodes if "RowFrame, -20, currentrow" in exprs]
    assert frames and all("date" in keys for keys in frames)
    # Windows over a whole ticker only run on day tails, which a group limit cuts first.
    text = plan_text(analytics.news_signals(spark, sf001))
    whole = [keys for exprs, keys in nodes if "date" not in keys]
    assert whole and "WindowGroupLimit" in text
    assert os.path.isdir(sf001)
