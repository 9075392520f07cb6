"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from basketry.sources.store import Draft

logger = logging.getLogger(__name__)

# One in this many train orders, or products, is held out from training for evaluation.
HOLD_OUT_EVERY = 5


def report_quality(draft: Draft, table: str, metrics: DataFrame) -> DataFrame:
    """Write one row of metrics alongside the model, log it, and return the stored DataFrame."""
    stored = draft.replace(table, metrics)
    logger.info("%s: %s", table, stored.first().asDict())
    return stored
