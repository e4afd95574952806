"""The sequence-model kernel, samples, scoring and request validation."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from panelcast.plans import panel as P


def test_sequence_samples_match_brute_force(spark, sf_small):
    feats = P.features(spark, sf_small).toPandas()
    cols = ["approvals_lag1", "population_growth_yoy", "construction_cost_yoy", "season_q1", "season_q2",
            "season_q3", "season_q4", "post_accord_2022"]
    want = {}
    for code, g in feats.sort_values("quarter").groupby("lga_code"):
        g = g.reset_index(drop=True)
        for i in range(11, len(g) - 4):
            x = g.loc[i - 11:i, cols].astype(float).to_numpy()
            y = g.loc[i + 1:i + 4, "dwellings_approved"].astype(float).to_numpy()
            if np.isnan(x).any() or np.isnan(y).any():
                continue
            want[(code, g.loc[i, "quarter"])] = (x, y)
    got = P.sequence_samples(spark, sf_small).collect()
    assert len(got) == len(want)
    for r in got:
        x, y = want[(r["lga_code"], r["end_quarter"])]
        assert np.allclose(np.array(r["x"]), x) and np.allclose(np.array(r["y"]), y)


_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _brute_force(body: str):
    """Independent reading of the validation rules with the json module."""
    try:
        doc = json.loads(body.strip())
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("lga_code"), str) or not isinstance(doc.get("features"), dict):
        return None
    f = doc["features"]

    def num(v, integer):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            if integer and float(v) != int(v):
                return None
            return float(v)
        if isinstance(v, str):
            s = v.strip()
            if (_INT if integer else _DEC).match(s):
                return float(s)
        return None

    if "approvals_lag1" not in f or num(f["approvals_lag1"], False) is None:
        return None
    out = {"lga_code": doc["lga_code"], "approvals_lag1": num(f["approvals_lag1"], False)}
    for name, integer in [("population_growth_yoy", False), ("construction_cost_yoy", False), ("season_q1", True),
                          ("season_q2", True), ("season_q3", True), ("season_q4", True), ("post_accord_2022", True)]:
        if name not in f:
            out[name] = 0.0
            continue
        v = num(f[name], integer)
        if v is None:
            return None
        out[name] = v
    return out
