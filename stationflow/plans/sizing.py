"""Broadcast only what has been counted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import written

log = logging.getLogger(__name__)

# Largest side, in rows, that a join may copy to every executor; the session
# setting stationflow.maxBroadcastRows overrides it.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_SETTING = "stationflow.maxBroadcastRows"


def bounded_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else as is.

    The side is written out and counted as read back, so the decision rests on
    its real size and a later call sees rows that have come since; beyond the bound the join falls back to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    if max_rows is None:
        max_rows = int(small.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_ROWS)))
    kept = written(small, "join-side", "rows")
    n = kept.count()
    if n <= max_rows:
        return F.broadcast(kept)
    log.info("not broadcasting a %d-row side (bound %d)", n, max_rows)
    return kept
