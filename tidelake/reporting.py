"""Logging helpers for job steps, errors and rejected input."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tidelake.workspace import save_table

log = logging.getLogger("tidelake")

# Exceptions raised by source or storage failures, as opposed to bugs in the calling code.
READ_AND_WRITE_ERRORS = (PySparkException, Py4JJavaError, OSError)

_MAX_LOGGED_FINDINGS = 20


def log_findings(findings_df: DataFrame, description: str) -> None:
    """Log the first few findings, if there are any. Callers save the full list as a table."""
    examples = findings_df.take(_MAX_LOGGED_FINDINGS + 1)
    if examples:
        preview = "; ".join(
            ", ".join(map(str, row)) for row in examples[:_MAX_LOGGED_FINDINGS]
        )
        log.warning(
            "%s: %s%s",
            description,
            preview,
            "; and more" if len(examples) > _MAX_LOGGED_FINDINGS else "",
        )


def report(findings_df: DataFrame, description: str, path: str) -> None:
    """Save all findings as a new table, and log the first few along with the table's path."""
    log_findings(
        save_table(findings_df, path), f"{description} (all are listed in {path})"
    )


def log_step(step: str) -> None:
    log.info("finished step: %s", step)


def get_root_cause_message(error: Exception) -> str:
    """Return the message of an error's root cause, without the stack trace."""
    if not isinstance(error, Py4JJavaError):
        return str(error)
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
