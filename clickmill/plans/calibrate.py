"""Fit and persist a calibration from logged scores, and apply it to new scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickmill.operators.calibration import fit_calibration, with_calibrated_score
from clickmill.sources.store import Overwrite, Store

CALIBRATION_TABLE = "calibration"


def store_calibration(
    store: Store, scored_df: DataFrame, by: Sequence[str] = ()
) -> None:
    """Fit a calibration per group of labelled scores and overwrite the calibration table."""
    store.commit(
        {CALIBRATION_TABLE: Overwrite(fit_calibration(scored_df, by))}, by=list(by)
    )


def apply_calibration(store: Store, df: DataFrame) -> DataFrame:
    """Add a ``calibrated`` click probability for each score using the stored calibration."""
    return with_calibrated_score(df, store.read(CALIBRATION_TABLE), store.notes["by"])
