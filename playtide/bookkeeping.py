"""Best-effort error handling, so that a failure to write logs or run history does not fail a data job."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)


@contextmanager
def best_effort(what: str) -> Iterator[None]:
    """Suppress any exception raised inside the block and log it as a warning."""
    try:
        yield
    except Exception:
        logger.warning("Could not %s; carrying on", what, exc_info=True)
