"""Properties that must hold for any input: ranges, order independence, exact merging."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlelake.operators import clean
from candlelake.plans.refresh import silver_metrics

SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)
RAW_DDL = (
    "file_path string, begin string, open double, close double, high double, low double, "
    "volume double, value double, end string"
)
FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.floats(min_value=0.01, max_value=1e6, allow_nan=False, allow_infinity=False)
maybe = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 5.0]))
bars = st.lists(
    st.tuples(
        st.sampled_from(["raw/AAA/1d/2024.json", "raw/BBB/1m/2024/01.json", "raw/ticker=CCC/interval=1d/year=2024/month=0/p.json"]),
        st.integers(min_value=1, max_value=6),
        maybe, st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])), maybe, maybe, maybe,
    ),
    min_size=1,
    max_size=40,
)


def as_raw(spark, rows):
    data = [(p, f"2024-01-0{d}", o, c, h, lo, v, None, None) for p, d, o, c, h, lo, v in rows]
    return spark.createDataFrame(data, RAW_DDL)


@FEW
@given(closes=st.lists(prices, min_size=1, max_size=60))
def test_rsi_in_range_and_sma_between_extremes(spark, closes):
    start = dt.datetime(2024, 1, 1)
    rows = [("X", "1m", start + dt.timedelta(minutes=i), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    out = silver_metrics(spark.createDataFrame(rows, SILVER_DDL)).orderBy("ts").collect()
    for i, r in enumerate(out):
        window = closes[max(0, i - 19) : i + 1]
        assert 0.0 <= r.rsi_14 <= 100.0
        assert min(window) - 1e-6 <= r.sma_20 <= max(window) + 1e-6


@FEW
@given(rows=bars, seed=st.integers(min_value=0, max_value=1000))
def test_cleaning_ignores_order_and_partitioning(spark, rows, seed):
    import random

    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = sorted(map(tuple, clean.clean_bronze(as_raw(spark, rows)).collect()))
    b = sorted(map(tuple, clean.clean_bronze(as_raw(spark, shuffled).repartition(3)).collect()))
    assert a == b


@FEW
@given(first=bars, second=bars)
def test_merging_batches_equals_cleaning_everything(spark, first, second):
    merged = clean.dedup_candles(
        clean.clean_bronze(as_raw(spark, first)).unionByName(
            clean.drop_incomplete(clean.cast_candles(as_raw(spark, second)))
        )
    ).select("ticker", "interval", "ts", "open", "high", "low", "close", "volume")
    whole = clean.clean_bronze(as_raw(spark, first + second))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
