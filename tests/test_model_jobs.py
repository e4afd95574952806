"""Training, serving and comparing sequence models, with small networks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from panelcast import config
from panelcast.plans import monitoring


def _samples(spark, n: int, validation: int):
    """Targets that equal the last step's only feature; the first ``validation`` samples validate."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        x = rng.random((3, 1))
        rows.append((f"{i:04}", dt.date(2020, 1, 1), x.tolist(), [float(x[-1, 0])] * 2, "validation" if i < validation else "train"))
    return spark.createDataFrame(rows, "lga_code string, end_quarter date, x array<array<double>>, y array<double>, split string")


def test_logged_forecasts_are_scored_as_row_by_row(spark, odd_dir):
    panel: dict = {}
    for name in ("dwelling_approvals", "later_approvals"):
        for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect():
            if r.dwellings_approved is not None:
                key = r.lga_code, r.quarter
                panel[key] = max(panel.get(key, r.dwellings_approved), r.dwellings_approved)
    want = {}
    for r in spark.read.parquet(f"{odd_dir}/forecast_log.parquet").collect():
        if r.actual_values:
            continue
        quarter = [12 * r.timestamp.year + 3 * ((r.timestamp.month - 1) // 3) + 3 * k for k in range(1, len(r.predicted_values) + 2)]
        dates = [dt.date(q // 12, q % 12 + 1, 1) for q in quarter]
        values = [panel.get((r.lga_code, d)) for d in dates[:-1]]
        errors = [abs(p - v) for p, v in zip(r.predicted_values, values) if v is not None]
        want[r.id] = (r.timestamp, r.lga_code, r.model_version, dates[0], values, len(errors), sum(errors) / len(errors) if errors else None)
    found = monitoring.score_logged_forecasts(spark, odd_dir)
    assert [t for _, t in found.dtypes] == ["bigint", "timestamp", "string", "string", "date", "array<double>", "int", "double"]
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == want.keys() and any(w[5] for w in want.values())
    assert all(rows[i][:6] == want[i][:6] and rows[i][6] == pytest.approx(want[i][6]) for i in want)
