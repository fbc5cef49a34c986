"""Building small change logs for tests; every record passed in is made up by the test itself."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.schemas import BINLOG

COMMITTED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def log(spark, changes):
    """A change log from ``(seq, table, value)`` triples; ``value`` may be a dict (dumped) or raw text."""
    db_of = {"user_info": "game_billing", "recharge_info": "game_billing", "t_provider": "supply_hub"}
    rows = []
    for seq, table, value in changes:
        text = json.dumps(value, ensure_ascii=False) if isinstance(value, (dict, list)) else value
        rows.append((seq, db_of.get(table, "game_billing"), table, None, text, COMMITTED))
    return spark.createDataFrame(rows, BINLOG)
