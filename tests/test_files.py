"""Layouts of written files: series CSV folders, landed JSON chunks, analysis exports."""

import datetime as dt
import glob
import json
import os

from candlelake.operators.analytics import feature_preset
from candlelake.plans.refresh import silver_metrics
from candlelake.sinks import exports
from candlelake.workspace import fresh_dir

SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)


def gold(spark):
    start = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        (t, i, start + dt.timedelta(minutes=k), None if k == 1 else 1.0, 2.0, 0.5, 1.5 + k, 10.0)
        for t in ["AAA", "0007"] for i in ["1d", "1m"] for k in range(3)
    ]
    return silver_metrics(spark.createDataFrame(rows, SILVER_DDL))


def test_series_csv_folders_and_headers(spark):
    path = fresh_dir(spark, "csv")
    slice_ = gold(spark).drop("created_at")
    exports.export_series_csv(slice_, path)
    local = path.removeprefix("file:")
    folders = sorted(os.path.relpath(d, local) for d in glob.glob(f"{local}/ticker=*/interval=*"))
    assert folders == ["ticker=0007/interval=1d", "ticker=0007/interval=1m", "ticker=AAA/interval=1d", "ticker=AAA/interval=1m"]
    for name in glob.glob(f"{local}/ticker=*/interval=*/*.csv"):
        with open(name) as handle:
            lines = handle.read().splitlines()
        assert lines[0].startswith("ts,open,high,low,close,volume")
        assert lines[1].startswith("2024-01-01 10:00:00,1.0")
        assert lines[2].startswith("2024-01-01 10:01:00,,")
    back = exports.read_series_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, slice_.collect()))


def test_analysis_export_round_trip(spark):
    result = feature_preset(gold(spark))
    for fmt in ["json", "csv"]:
        path = fresh_dir(spark, "analysis")
        exports.export_analysis(result, path, fmt)
        back = exports.read_analysis(spark, path, fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))
    path = fresh_dir(spark, "analysis")
    exports.export_analysis(result, path, "json")
    first = json.loads(open(glob.glob(f"{path.removeprefix('file:')}/*.json")[0]).readline())
    assert "T" in first["ts"] and "price_change" in first
