"""Logging helpers for job metrics, schemas and data previews.

Everything goes to the ``matinee`` logger at level INFO. Records emitted by `log_metrics` also expose their
metrics in the ``figures`` attribute, for handlers that export to a metrics system.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit

log = logging.getLogger("matinee")

_CELL_WIDTH = 40


def log_metrics(subject: str, **figures: object) -> None:
    """Log named metrics for ``subject``."""
    text = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", subject, text, extra={"subject": subject, "figures": figures})


def log_schema(subject: str, df: DataFrame) -> None:
    """Log the schema of ``df`` as a tree."""
    log.info("schema of %s:\n%s", subject, df.schema.treeString())


def log_preview(subject: str, df: DataFrame, num_rows: int) -> None:
    """Log up to ``num_rows`` rows, with cells truncated to fit a terminal."""
    truncated_cols = [
        left(df[name].cast("string"), lit(_CELL_WIDTH)) for name in df.columns
    ]
    lines = [df.columns, *df.select(truncated_cols).take(num_rows)]
    log.info(
        "preview of %s:\n%s",
        subject,
        "\n".join(" | ".join(map(str, line)) for line in lines),
    )
