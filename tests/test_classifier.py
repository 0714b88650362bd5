"""The image classifier: accuracy on held-out images, sums against direct formulas, and models that don't fit their features."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from inkstone.operators import sampling


def test_nested_sets_are_the_single_subsamples(spark):
    rows = spark.range(200).selectExpr("CAST(id AS STRING) AS file_name", "CAST(CAST(SQRT(id) AS INT) AS STRING) AS label", "'train' AS split")
    rates = (0.07, 0.33, 1.0)
    found = sampling.subsample_sets(rows, rates).collect()
    for k, rate in enumerate(rates):
        assert {r.file_name for r in found if r.sets >> k & 1} == {r.file_name for r in sampling.proportional_subsample(rows, rate).collect()}
