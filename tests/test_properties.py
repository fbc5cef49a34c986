"""Property tests: the as-of enrichment equals a sequential dictionary model on random logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import log
from tidemark.operators import enrich as E
from tidemark.operators import parse as P
from tidemark.operators.skew import HotKey
from tidemark.schemas import RECHARGE_INFO, USER_INFO
from tidemark.sources.select import only_table

# Made-up change logs: each step is a user upsert, a user delete or a fact, for a few user ids.
STEP = st.tuples(st.sampled_from(["upsert", "delete", "fact", "marker"]), st.integers(1, 3),
                 st.sampled_from(["a", "b", "c"]), st.booleans())


def _changes(steps):
    changes = []
    for seq, (kind, uid, name, repeat) in enumerate(steps, start=1):
        if kind == "upsert":
            change = (seq, "user_info", {"after": {"user_id": uid, "username": name}, "op": "u"})
        elif kind == "marker":
            change = (seq, "user_info", {"after": {"user_id": uid, "username": "__DELETED__"}, "op": "u"})
        elif kind == "delete":
            change = (seq, "user_info", {"before": {"user_id": uid}, "op": "d"})
        else:
            change = (seq, "recharge_info", {"after": {"id": seq, "user_id": uid, "price": 1}, "op": "c"})
        changes.append(change)
        if repeat:
            changes.append(change)
    return changes


def _model(steps):
    """Apply changes one by one; each fact reads the current user row of its id."""
    state, out = {}, {}
    for seq, (kind, uid, name, _) in enumerate(steps, start=1):
        if kind == "upsert":
            state[uid] = name
        elif kind in ("delete", "marker"):
            state.pop(uid, None)
        else:
            out[seq] = (uid in state, state.get(uid))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(STEP, min_size=1, max_size=30))
def test_asof_equals_sequential_model(spark, steps):
    changes = log(spark, _changes(steps))
    facts = P.fact_key_filter(P.parse_fact(only_table(changes, RECHARGE_INFO)))
    dims = P.parse_dim(only_table(changes, USER_INFO))
    want = _model(steps)
    got = {r.seq: (r.dim_hit, r.username) for r in E.enrich_asof(facts, dims).collect()}
    assert got == want
    split = {r.seq: (r.dim_hit, r.username)
             for r in E.enrich_asof(facts, dims, hot=[HotKey("1", 1, len(steps), 3)]).collect()}
    assert split == want


PROVIDER_STEP = st.tuples(st.sampled_from(["c", "u", "d"]), st.integers(1, 4), st.sampled_from(["x", "y", None]),
                          st.booleans())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PROVIDER_STEP, min_size=1, max_size=25))
def test_compacted_mirror_equals_last_write_wins(spark, steps):
    from pyspark.sql import functions as F

    from tidemark.operators import records as R

    changes, model = [], {}
    for seq, (op, pid, name, repeat) in enumerate(steps, start=1):
        row = {"id": pid, "name": name, "description": None}
        change = (seq, "t_provider", {"before": row, "after": None, "op": "d"} if op == "d"
                  else {"before": None, "after": row, "op": op})
        changes.append(change)
        if repeat:
            changes.append(change)
        if op == "d":
            model.pop(pid, None)
        else:
            model[pid] = (name, seq)
    rows = P.changelog_table(log(spark, changes)).dropDuplicates(["seq"])
    records = R.upsert_records(rows, ["id"], ["id", "name", "description"], F.col("op") == "d")
    compacted = R.upsert_compact(records, "id bigint, name string, description string")
    assert {r.id: (r.name, r.last_seq) for r in compacted.collect()} == model
