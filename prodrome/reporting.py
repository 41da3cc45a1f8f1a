"""Write small summary DataFrames to the application log."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_ROWS = 200

logger = logging.getLogger(__name__)


def log_summary(title: str, summary: DataFrame) -> None:
    """Log a summary at INFO level, one line per row. The DataFrame is not evaluated if INFO is disabled."""
    if not logger.isEnabledFor(logging.INFO):
        return
    rows = summary.take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        logger.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    if rows[MAX_LOGGED_ROWS:]:
        logger.info("%s: further rows are not shown", title)
