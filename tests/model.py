"""A plain-Python model of the feed semantics, used as a brute-force check.

It decodes each payload with the standard library's strict JSON parser and
replays changes one key at a time in sorted order, the way a single-threaded
replicator would. It shares no code with the Spark implementation.
"""

from __future__ import annotations

import json
import re

PREFIX = (
    '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", '
    '"name": "ChangeRecord", "fields":'
)
META = ["domain", "server_id", "sequence", "event_number", "timestamp"]
ROW = [
    "Product_IDs",
    "Service_IDs",
    "ContractInfoAssets",
    "ContractOperations",
    "Channels",
    "ApplicableLocation",
    "Tags",
]
TYPES = {"insert": "inserted", "update_after": "updated", "delete": "deleted", "update_before": "ignored"}
EMPTY = re.compile(r"[ \t\r\n]*(null)?[ \t\r\n]*")


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def classify(value):
    """(outcome, record dict or None) for one payload."""
    if value is not None and value.startswith(PREFIX):
        return "skipped_schema", None
    if value is None or EMPTY.fullmatch(value):
        return "skipped_empty", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "invalid_json", None
    for f in META:
        v = obj.get(f)
        if v is None:
            continue
        if type(v) is not int or not (-(2**31) <= v < 2**31):
            return "invalid_json", None
    rec = {f: obj.get(f) for f in META}
    et = obj.get("event_type")
    rec["event_type"] = _as_text(et)
    rec["Contract_ID"] = _as_text(obj.get("Contract_ID"))
    for f in ROW:
        rec[f] = _as_text(obj.get(f))
    if et not in TYPES:
        return "invalid_event_type", rec
    if rec["Contract_ID"] is None:
        return "invalid_key", rec
    return TYPES[et], rec


def _nl(v):
    """Sort key with null lowest."""
    return (0, 0) if v is None else (1, v)


def order_key(rec, msg):
    return (
        _nl(rec["sequence"]),
        _nl(rec["event_number"]),
        _nl(msg["timestamp"]),
        _nl(msg["topic"]),
        _nl(msg["partition"]),
        _nl(msg["offset"]),
    )


def applied(messages, outcomes=("inserted", "updated", "deleted")):
    """(record, message) pairs for applied messages, one per distinct message."""
    seen = set()
    out = []
    for m in messages:
        mid = (m["topic"], m["partition"], m["offset"])
        if mid in seen:
            continue
        seen.add(mid)
        outcome, rec = classify(m["value"])
        if outcome in outcomes:
            out.append((rec, m))
    return out


def replay(messages, table=None):
    """Replay applied changes in order; returns {key: row tuple} of live rows."""
    state = {}
    if table:
        for row in table:
            state[row["Contract_ID"]] = ("insert", tuple(row[c] for c in ROW))
    changes = sorted(applied(messages), key=lambda p: order_key(*p))
    for rec, _ in changes:
        state[rec["Contract_ID"]] = (rec["event_type"], tuple(rec[c] for c in ROW))
    return {k: v[1] for k, v in state.items() if v[0] != "delete"}
