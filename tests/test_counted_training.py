"""Folds, fits and reports count rows first, so that little of a large table is sorted, learned from or scored singly."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabinlens.plans import survey, training


def test_an_experiment_keeps_counts_instead_of_rows(spark, small_dir):
    folded = training._folded(spark, small_dir, "v3.0")
    try:
        learned = survey.version_rows(spark, small_dir, "v3.0", ("train",)).count()
        assert folded.agg(F.sum("n_rows")).first()[0] == learned > folded.count()
    finally:
        folded.unpersist()
