"""Volume profile and point of control on hand-worked rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from instants import utc
from tidemark.operators import bars as bar_ops, profile

DDL = "ticker string, ts timestamp, close double, volume long"


def day_bars(spark, ticker, day, pairs):
    rows = [(ticker, day + dt.timedelta(minutes=2 * i), c, v) for i, (c, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, DDL)


def test_binning_sends_whole_volume_to_close_level(spark):
    df = day_bars(spark, "AAA", utc(2024, 1, 2, 14), [(10.04, 100), (10.05, 60), (10.14, 70)])
    prof = {(r["price_level"], r["total_volume_at_level"]) for r in profile.volume_profile(df).collect()}
    assert prof == {(10.0, 100), (10.1, 130)}
    poc = profile.point_of_control(profile.volume_profile(df)).first()
    assert (poc["POC_Price"], poc["total_volume_at_level"]) == (10.1, 130)


def test_tie_goes_to_lowest_level(spark):
    df = day_bars(spark, "AAA", utc(2024, 1, 2, 14), [(10.2, 50), (10.0, 50)])
    assert profile.point_of_control(profile.volume_profile(df)).first()["POC_Price"] == 10.0
    ties = profile.poc_tie_days(profile.volume_profile(df)).first()
    assert (ties["tied_levels"], ties["POC_Price"], ties["total_volume_at_level"]) == (2, 10.0, 50)


def test_null_totals_rank_last_and_null_levels_lose_ties(spark):
    # Null totals never win; the null level competes on its total and loses a tie.
    df = day_bars(spark, "AAA", utc(2024, 1, 2, 14), [(10.0, None), (11.0, 1)])
    poc = profile.point_of_control(profile.volume_profile(df)).first()
    assert (poc["POC_Price"], poc["total_volume_at_level"]) == (11.0, 1)
    tied = day_bars(spark, "BBB", utc(2024, 1, 2, 14), [(None, 500), (float("nan"), 400), (12.0, 900)])
    poc = profile.point_of_control(profile.volume_profile(tied)).first()
    assert (poc["POC_Price"], poc["total_volume_at_level"]) == (12.0, 900)


def test_latest_dates_are_global(spark):
    aaa = [("AAA", utc(2024, 1, d, 15), 10.0, 1) for d in range(1, 7)]
    bbb = [("BBB", utc(2024, 1, d, 15), 20.0, 1) for d in (1, 2)]
    df = spark.createDataFrame(aaa + bbb, DDL)
    got = sorted((r["ticker"], r["date"].day) for r in profile.daily_poc(df).collect())
    assert got == [("AAA", d) for d in range(2, 7)] + [("BBB", 2)]


def test_profile_sums_to_day_volume(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/lake_bars.parquet")
    prof = profile.volume_profile(bars).groupBy("ticker", "date").sum("total_volume_at_level")
    day = bar_ops.rollup_bars(bars).select("ticker", "date", "volume")
    bad = prof.join(day, ["ticker", "date"]).where("`sum(total_volume_at_level)` <=> volume = false")
    assert bad.count() == 0


def test_no_level_exceeds_the_poc(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/lake_bars.parquet")
    prof = profile.volume_profile(bars)
    poc = profile.point_of_control(prof).select("ticker", "date", "total_volume_at_level")
    over = (prof.join(poc.withColumnRenamed("total_volume_at_level", "poc_total"), ["ticker", "date"])
            .where("total_volume_at_level > poc_total"))
    assert over.count() == 0


def greedy_value_area(levels, share=0.7):
    """Brute force: walk out from the POC one neighbouring level at a time."""
    levels = sorted(levels)
    total = sum(v for _, v in levels)
    poc = min(levels, key=lambda lv: (-lv[1], lv[0]))
    i = levels.index(poc)
    lo, hi, got = i, i, poc[1]
    while got < share * total and (lo > 0 or hi < len(levels) - 1):
        up = levels[hi + 1][1] if hi < len(levels) - 1 else None
        down = levels[lo - 1][1] if lo > 0 else None
        if down is None or (up is not None and up >= down):
            hi += 1
            got += up
        else:
            lo -= 1
            got += down
    return poc[0], levels[lo][0], levels[hi][0], got, total


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 30)), min_size=1, max_size=25,
                unique_by=lambda t: t[0]))
def test_value_area_matches_greedy_walk(spark, pairs):
    levels = [(round(10 + p / 10, 1), v) for p, v in pairs]
    df = spark.createDataFrame([("AAA", utc(2024, 1, 2).date(), p, v) for p, v in levels],
                               "ticker string, date date, price_level double, total_volume_at_level long")
    r = profile.value_area(df).first()
    got = (r["POC_Price"], r["value_area_low"], r["value_area_high"], r["value_area_volume"], r["total_volume"])
    assert got == greedy_value_area(levels)


def test_daily_poc_on_gold_prunes_date_partitions(spark, sf001):
    import contextlib
    import io
    import tempfile
    from tidemark.sources import lake
    root = tempfile.mkdtemp(prefix="tidemark-gold-")
    bars = spark.read.parquet(f"{sf001}/lake_bars.parquet")
    lake.init_lake(spark, root, prices_seed=bars)
    path, _ = lake.gold_paths(root)
    dated = lake.read_gold_prices(spark, path, with_load=True)
    from_gold = profile.daily_poc(dated)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        from_gold.explain("formatted")
    assert "PartitionFilters: [date" in plan.getvalue() and " IN (" in plan.getvalue()
    assert {tuple(r) for r in from_gold.collect()} == {tuple(r) for r in profile.daily_poc(bars).collect()}
