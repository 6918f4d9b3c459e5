"""Test isotonic calibration against a reference implementation."""

import math

import numpy as np
import pytest

from clickmill.cli import main
from clickmill.operators import calibration
from clickmill.operators.calibration import fit_calibration, with_calibrated_score
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from tests import brute_force
from tests.comparison import get_physical_plan, values

SCHEMA = "row_id bigint, run string, label int, score double"


def calibrated(df):
    return with_calibrated_score(df, fit_calibration(df, ["run"]), ["run"])


@pytest.mark.parametrize(("merge_bits", "broadcast_bytes"), [(5, 1 << 20), (2, 0)])
def test_distributed_isotonic_regression_matches_reference(
    table, configure, monkeypatch, merge_bits, broadcast_bytes
):
    monkeypatch.setattr(calibration, "MERGE_BITS", merge_bits)
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    scores, draws = np.random.default_rng(0).random((2, 400))
    runs = {
        "rising": (draws < scores, scores),
        "falling": (draws > scores, scores),
        "late drop": ((draws < scores) & (scores < 0.7), scores),
        "tied": (draws < scores, scores.round(1)),
        "constant": (draws < 0.3, np.full(400, 0.5)),
    }
    rows = [
        (run, int(y), float(x)) for run, pairs in runs.items() for y, x in zip(*pairs)
    ]
    result_df = calibrated(table([(i, *row) for i, row in enumerate(rows)], SCHEMA))
    calibrators = {
        run: brute_force.fit_isotonic_regression(*pairs) for run, pairs in runs.items()
    }
    assert values(result_df, "calibrated") == [
        calibrators[run](score) for run, _, score in rows
    ]
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == (
        not broadcast_bytes
    )


def test_rows_excluded_from_fitting_are_calibrated_when_possible(table):
    cases = [
        ("a", 0, 0.2, 0.0),
        ("a", 1, 0.6, 0.5),
        ("a", 0, 0.6, 0.5),
        ("a", 1, 1.0, 1.0),
        ("a", None, 0.1, 0.0),
        ("a", 7, 0.99, 0.5),
        *(("a", 1, score, None) for score in (None, math.nan, math.inf, -0.1, 1.1)),
        ("A", None, 0.5, None),
        ("zeros", 0, -0.0, 0.5),
        ("zeros", 1, 0.0, 0.5),
        (None, 1, 0.5, None),
    ]
    df = table([(i, *case[:3]) for i, case in enumerate(cases)], SCHEMA)
    assert values(calibrated(df), "calibrated") == [case[3] for case in cases]
    assert calibrated(table([], SCHEMA)).isEmpty()


def test_saved_calibration_applies_to_new_scores(spark, table, tmp_path):
    train_dir, test_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    pairs = [(0, 0.2), (1, 0.4), (0, 0.5), (1, 0.8)]
    table(pairs, "label int, score double").write.parquet(train_dir)
    table(enumerate([0.0, 0.4, 0.79, 0.9]), "row_id int, score double").write.parquet(
        test_dir
    )
    main(["fit-calibration", train_dir, model_dir])
    main(["calibrate", test_dir, model_dir, output_dir])
    assert values(spark.read.parquet(output_dir), "calibrated") == [0.0, 0.5, 0.5, 1.0]
