"""Jobs that start, level, mend and trim replicas and feeds, against plain Python over the same tables."""

import json
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import model
from data_folders import data_dir
from feed_builder import messages, record
from rowtide.operators.announced import announced_fields_of
from rowtide.operators.backfill import publish_changes, snapshot_to_changes, write_messages
from rowtide.operators.classify import classify_messages
from rowtide.plans import feed_jobs, history_jobs, replica_jobs

FOLDERS = ["sf0.001", "odd"]
REPLICATOR, AUDITOR = "contract-replicator", "contract-auditor"


def table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def positions(folder, group):
    """Committed offset per partition: that of the highest commit id."""
    found = {}
    for c in sorted(table(folder, "consumer_offsets"), key=lambda c: c["commit_id"]):
        if c["group_id"] == group:
            found[c["topic"], c["partition"]] = c["committed_offset"]
    return found


def as_rows(df):
    return {r["Contract_ID"]: tuple(r[c] for c in model.ROW) for r in df.collect()}


def message_id(m):
    return m["topic"], m["partition"], m["offset"]


def bad_ids(msgs):
    return {message_id(m) for m in msgs if model.classify(m["value"])[0].startswith("invalid")}


def replay_sources(msgs):
    """Plain replay of a feed that several databases write."""
    first = {}
    for m in sorted(msgs, key=lambda m: (m["timestamp"], *message_id(m))):
        first.setdefault(m["value"], m)
    put_forward = {}
    for n, m in enumerate(first.values()):
        outcome, rec = model.classify(m["value"])
        if outcome not in ("inserted", "updated", "deleted"):
            continue
        named = rec["domain"] is not None and rec["server_id"] is not None
        source = (rec["domain"], rec["server_id"]) if named else n
        place = model._nl(rec["sequence"]), model._nl(rec["event_number"]), n
        old = put_forward.get((rec["Contract_ID"], source))
        if old is None or place >= old[0]:
            put_forward[rec["Contract_ID"], source] = place, outcome, tuple(rec[c] for c in model.ROW)
    last = {}
    for (key, _), (place, outcome, row) in sorted(put_forward.items(), key=lambda v: v[1][0][2]):
        last[key] = None if outcome == "deleted" else row
    return {k: v for k, v in last.items() if v is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_missed_changes(spark, folder):
    applied, images = {}, {}
    arrival = lambda m: (m["timestamp"], *message_id(m))
    for m in sorted(table(folder, "change_messages"), key=arrival):
        outcome, rec = model.classify(m["value"])
        if outcome.startswith(("skipped", "invalid")):
            continue
        place = (model._nl(rec["sequence"]), model._nl(rec["event_number"]))
        row = tuple(rec[c] for c in model.ROW)
        if outcome in ("inserted", "updated", "deleted"):
            applied[rec["Contract_ID"], place] = None if outcome == "deleted" else row
        if outcome in ("deleted", "ignored"):
            images[rec["Contract_ID"], place, rec["event_type"]] = row, rec
    held = defaultdict(list)
    for (key, place), row in applied.items():
        held[key].append((place, row))
    start = {r["Contract_ID"]: tuple(r[c] for c in model.ROW) for r in table(folder, "contract_snapshot")}
    expected = set()
    for (key, place, event_type), (row, rec) in images.items():
        earlier = [v for v in held[key] if v[0] < place]
        was = max(earlier, key=lambda v: v[0])[1] if earlier else start.get(key)
        if was != row:
            problem = "no_row" if was is None else "other_row"
            expected.add((key, rec["sequence"], rec["event_number"], event_type, problem))
    got = [tuple(r) for r in history_jobs.missed_changes(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_counts_by_version(spark, folder):
    committed = {(c["version"], c["attempt"]) for c in table(folder, "replica_commits")}
    by_version = defaultdict(list)
    for r in table(folder, "replica_deltas"):
        if (r["version"], r["attempt"]) in committed:
            by_version[r["version"]].append(r)

    def products(row):
        try:
            doc = json.loads(row["Product_IDs"] or "")
        except ValueError:
            return set()
        listed = doc.get("ProductIDs") if isinstance(doc, dict) else None
        ids = [e.get("ID") if isinstance(e, dict) else None for e in listed] if isinstance(listed, list) else []
        return {i for i in ids if isinstance(i, str)}

    state, before, expected = {}, Counter(), {}
    for version in sorted(by_version):
        for r in by_version[version]:
            place = (model._nl(r["sequence"]), model._nl(r["event_number"]), version)
            if r["Contract_ID"] not in state or place > state[r["Contract_ID"]][0]:
                state[r["Contract_ID"]] = place, set() if r["deleted"] else products(r)
        counts = Counter(p for _, held in state.values() for p in held)
        expected |= {(version, p): counts[p] for p in counts.keys() | before.keys() if counts[p] != before[p]}
        before = counts
    got = {(r["version"], r["product_id"]): r["contracts"] for r in replica_jobs.product_counts_by_version(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_level_replicas(spark, folder):
    msgs = table(folder, "change_messages")

    def replica(group):
        seen = positions(folder, group)
        return model.replay([m for m in msgs if m["offset"] < seen.get((m["topic"], m["partition"]), 0)])

    new, old = replica(REPLICATOR), replica(AUDITOR)
    expected = {k: ("insert" if k not in old else "update", *new[k]) for k in new if old.get(k) != new[k]}
    expected |= {k: ("delete", *[None] * 7) for k in old.keys() - new.keys()}
    got = {r["Contract_ID"]: tuple(r)[1:] for r in replica_jobs.level_replicas(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_undo_records_restore_the_wanted_rows(spark, folder):
    msgs, start = table(folder, "change_messages"), table(folder, "contract_snapshot")

    def is_bad(m):
        outcome, rec = model.classify(m["value"])
        applied = outcome in ("inserted", "updated", "deleted")
        return applied and replica_jobs.BAD_AFTER < (rec["sequence"] or 0) <= replica_jobs.BAD_UP_TO

    now, wanted = model.replay(msgs, start), model.replay([m for m in msgs if not is_bad(m)], start)
    records = [r.asDict() for r in replica_jobs.undo_changes(spark, data_dir(folder)).collect()]
    assert {r["Contract_ID"] for r in records} == {k for k in now.keys() | wanted.keys() if now.get(k) != wanted.get(k)}
    for r in records:
        key = r["Contract_ID"]
        assert r["event_type"] == ("insert" if key not in now else "delete" if key not in wanted else "update_after")
        assert tuple(r[c] for c in model.ROW) == (wanted.get(key) or now[key])
    first = min(m["timestamp"] for m in msgs)  # so the numbers alone must rank them above
    added = [dict(topic="", partition=0, offset=n, timestamp=first, value=json.dumps(r)) for n, r in enumerate(records)]
    assert model.replay(msgs + added, start) == wanted


@pytest.mark.parametrize("folder", FOLDERS)
def test_trimmed_feed_holds_what_is_needed(spark, folder):
    msgs = {message_id(m): m for m in table(folder, "change_messages")}
    groups = {c["group_id"] for c in table(folder, "consumer_offsets")}
    lowest = {}
    for group in groups:
        for partition, offset in positions(folder, group).items():
            lowest[partition] = min(offset, lowest.get(partition, offset))
    needed = {i for i in msgs if i[2] >= lowest.get(i[:2], 0)}
    latest = {}
    for rec, m in sorted(model.applied(msgs.values()), key=lambda p: model.order_key(*p)):
        latest[rec["Contract_ID"]] = message_id(m)
    trimmed = feed_jobs.trim_landed_feed(spark, data_dir(folder)).select("topic", "partition", "offset", "key", "value").collect()
    assert sorted(map(message_id, trimmed)) == sorted(needed | set(latest.values()))
    assert all((r["key"], r["value"]) == (msgs[message_id(r)]["key"], msgs[message_id(r)]["value"]) for r in trimmed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_announced_fields(spark, folder):
    known = {*model.META, "event_type", "Contract_ID", *model.ROW}
    in_force, expected = set(), {}
    for m in sorted(table(folder, "change_messages"), key=lambda m: (m["timestamp"], *message_id(m))):
        outcome, rec = model.classify(m["value"])
        if outcome == "skipped_schema":
            try:
                fields = json.loads(m["value"])["fields"]
            except (ValueError, KeyError):
                continue
            if isinstance(fields, list):
                in_force = {f.get("name") for f in fields if isinstance(f, dict)}
        elif not outcome.startswith(("skipped", "invalid")):
            for name, value in json.loads(m["value"]).items():
                if name not in known:
                    text = value if isinstance(value, str) else None
                    expected[*message_id(m), rec["Contract_ID"], name] = name in in_force, text, value
    got = {}
    for r in feed_jobs.decode_announced_fields(spark, data_dir(folder)).collect():
        value = None if r["json_value"] is None else json.loads(r["json_value"])
        got[*message_id(r), r["Contract_ID"], r["field_name"]] = r["announced"], r["text_value"], value
    assert got == expected


def test_a_field_is_announced_from_its_announcement_on(spark):
    """Made-up records with further fields of every kind, around announcements hours apart."""
    announce = lambda *names: model.PREFIX + json.dumps([{"name": n, "type": "int"} for n in names]) + "}"
    odd = record("insert", "K", 3)[:-1] + ', "twice": 1, "twice": "last", "none": null, "n": {"a": [1.5]}}'
    feed = messages(
        spark,
        [record("insert", "K", 1, region="x"), announce("region"), record("insert", "K", 2, region="y"), announce("n"), odd,
         model.PREFIX + "[broken", record("insert", "K", 4, region="z", n=1)],
        minutes_apart=90,
    )
    found = announced_fields_of(classify_messages(feed, keep=("timestamp", "value"), row=False)).collect()
    assert sorted((r["offset"], r["field_name"], r["announced"], r["text_value"], r["json_value"]) for r in found) == [
        (0, "region", False, "x", '"x"'),
        (2, "region", True, "y", '"y"'),
        (4, "n", True, None, '{"a":[1.5]}'),
        (4, "none", False, None, None),
        (4, "twice", False, "last", '"last"'),
        (6, "n", True, None, "1"),
        (6, "region", False, "z", '"z"'),
    ]
