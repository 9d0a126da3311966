"""Running a saved user analysis (stored Python source) on every series' latest slice.

A saved analysis defines ``custom_plot(df)``, which receives one series' slice as a pandas
frame, may add columns to it in place, and returns a chart. The analysis is run once per
series on executors; the chart is discarded (the chart helpers it calls are inert stand-ins)
and the columns it added to the frame it was given are kept. Assignments after the function
rebinds ``df`` to a new frame (for example a filtered copy) do not reach the result, exactly as
when the function is called on a frame and that frame is shown afterwards.

Stored source is executed as it is: run only analyses saved by trusted users.
"""

from __future__ import annotations

import builtins

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.analytics import DEFAULT_LIMIT, latest_n_bars_all_series
from candlelake.schemas import METRIC_COLUMNS, SERIES_KEY
from candlelake.workspace import ship_package

ENTRY_POINT = "custom_plot"
RESULT_SCHEMA = (
    "analysis_id long, ticker string, interval string, ts timestamp_ntz, open double, "
    "high double, low double, close double, volume double, sma_20 double, rsi_14 double, "
    "added map<string, double>, error string, added_text map<string, string>"
)


class _InertChart:
    """Stands in for chart libraries: every attribute and call returns another stand-in."""

    def __getattr__(self, name: str) -> "_InertChart":
        return self

    def __call__(self, *args, **kwargs) -> "_InertChart":
        return self


def _compile(code: str):
    chart = _InertChart()

    def load(name, *args):
        """Import as usual; libraries missing on the executors are charts, as far as a result goes."""
        try:
            return __import__(name, *args)
        except ModuleNotFoundError:
            return chart

    known = {**vars(builtins), "__import__": load}
    namespace = {"__builtins__": known, "pd": pd, "np": np, "px": chart, "go": chart, "make_subplots": chart}
    exec(compile(code, "<saved analysis>", "exec"), namespace)
    return namespace.get(ENTRY_POINT)


def run_saved_analysis(gold: DataFrame, analysis_id: int, code: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Run one saved analysis on each series' newest ``limit`` bars, ordered by time.

    One row per slice bar with the ten metric columns, ``added`` (the numeric columns the
    analysis added, by name), ``error`` (NULL, or why the analysis failed on that series,
    in which case the bars come back unchanged) and ``added_text`` (its other columns, as text).
    """
    ship_package(gold.sparkSession)
    slice_ = latest_n_bars_all_series(gold, limit)
    base = list(METRIC_COLUMNS)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        frame = group.sort_values("ts", kind="stable").reset_index(drop=True)
        error = None
        try:
            function = _compile(code)
            if function is None:
                raise NameError(f"the analysis defines no {ENTRY_POINT}()")
            function(frame)
            if missing := [c for c in base if c not in frame.columns]:
                raise KeyError(f"the analysis removed {', '.join(missing)}")
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
        if error is not None or len(frame) != len(group):
            frame = group.sort_values("ts", kind="stable").reset_index(drop=True)
        new = [c for c in frame.columns if c not in base]
        numeric = [c for c in new if pd.api.types.is_numeric_dtype(frame[c])]

        def maps(names: list, convert) -> list[dict]:
            columns = {str(c): [None if pd.isna(v) else convert(v) for v in frame[c]] for c in names}
            return [{c: values[i] for c, values in columns.items()} for i in range(len(frame))]

        added = maps(numeric, float)
        out = frame[base].copy()
        out.insert(0, "analysis_id", analysis_id)
        out["added"] = added
        out["error"] = error
        out["added_text"] = maps([c for c in new if c not in numeric], str)
        return out

    return slice_.groupBy(*SERIES_KEY).applyInPandas(run, RESULT_SCHEMA)


def saved_code(analyses: DataFrame, analysis_id: int | None = None) -> tuple[int, str]:
    """Id and source of one saved analysis: the given id, or the lowest id when ``None``."""
    chosen = analyses if analysis_id is None else analyses.filter(F.col("id") == analysis_id)
    row = chosen.orderBy("id").select("id", "code").first()
    if row is None:
        raise LookupError(f"no saved analysis with id {analysis_id}")
    return int(row["id"]), row["code"]
