"""Jobs whose result plain SQL cannot state exactly, checked against
brute-force Python, exact round trips, or their allowed error."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import model
from data_folders import data_dir
from rowtide.plans import backfill_jobs, history_jobs, monitor_jobs, replica_jobs

FOLDERS = ["sf0.001", "odd"]


def feed(folder):
    return pq.read_table(f"{data_dir(folder)}/change_messages.parquet").to_pylist()


def snapshot_rows(folder):
    return pq.read_table(f"{data_dir(folder)}/contract_snapshot.parquet").to_pylist()


def distinct_accepted(msgs, outcomes=("inserted", "updated", "deleted", "ignored")):
    return model.applied(msgs, outcomes)


def live(msgs):
    rows = model.replay(msgs)
    return {k: dict(zip(model.ROW, v)) for k, v in rows.items()}


def utc_day(ts):
    return ts.date()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_contracts_within_bound(spark, folder):
    exact = defaultdict(set)
    for rec, m in distinct_accepted(feed(folder)):
        exact[utc_day(m["timestamp"])].add(rec["Contract_ID"])
    got = {r["day"]: r["contracts"] for r in monitor_jobs.approx_distinct_contracts_daily(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day] - len(keys)) <= max(2, 0.05 * len(keys))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_lag_percentiles_within_rank_bound(spark, folder):
    lags = defaultdict(list)
    for rec, m in distinct_accepted(feed(folder)):
        if rec["server_id"] is not None and rec["timestamp"] is not None:
            lags[utc_day(m["timestamp"])].append(m["timestamp"].timestamp() - rec["timestamp"])
    got = {r["day"]: r for r in monitor_jobs.approx_lag_percentiles(spark, data_dir(folder)).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert got[day]["changes"] == n
        for p, col in [(0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds"), (0.99, "p99_lag_seconds")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[day][col]) < 1e-6]
            assert ranks, (day, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _embedded_rows(folder, column, member):
    out = []
    for key, row in live(feed(folder)).items():
        try:
            doc = json.loads(row[column]) if row[column] is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get(member), list):
            for i, e in enumerate(doc[member]):
                ident = e.get("ID") if isinstance(e, dict) else None
                out.append((key, i, ident if isinstance(ident, str) else None))
    return Counter(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_contract_products_and_services(spark, folder):
    d = data_dir(folder)
    got = Counter(tuple(r) for r in monitor_jobs.contract_products(spark, d).collect())
    assert got == _embedded_rows(folder, "Product_IDs", "ProductIDs")
    got = Counter(tuple(r) for r in monitor_jobs.contract_services(spark, d).collect())
    assert got == _embedded_rows(folder, "Service_IDs", "ServiceIDs")


@pytest.mark.parametrize("folder", FOLDERS)
def test_contracts_per_product(spark, folder):
    holders = defaultdict(set)
    for key, _, pid in _embedded_rows(folder, "Product_IDs", "ProductIDs"):
        if pid is not None:
            holders[pid].add(key)
    got = {r["product_id"]: r["contracts"] for r in monitor_jobs.contracts_per_product(spark, data_dir(folder)).collect()}
    assert got == {p: len(k) for p, k in holders.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_operation_flags_and_malformed(spark, folder):
    flags, bad = Counter(), Counter()
    shapes = {"Product_IDs": ("ProductIDs", list), "Service_IDs": ("ServiceIDs", list), "ContractOperations": ("ContractOperations", dict)}
    for key, row in live(feed(folder)).items():
        for col, (member, kind) in shapes.items():
            if row[col] is None:
                continue
            try:
                doc = json.loads(row[col])
            except ValueError:
                doc = None
            ok = isinstance(doc, dict) and isinstance(doc.get(member), kind)
            if not ok:
                bad[(key, col)] += 1
            elif col == "ContractOperations":
                for name, flag in doc[member].items():
                    flags[(key, name, flag if isinstance(flag, str) else json.dumps(flag, separators=(",", ":")))] += 1
    d = data_dir(folder)
    assert Counter(tuple(r) for r in monitor_jobs.contract_operation_flags(spark, d).collect()) == flags
    assert Counter(tuple(r) for r in monitor_jobs.malformed_embedded_json(spark, d).collect()) == bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_announced_schema_fields(spark, folder):
    seen = set()
    pairs = Counter()
    for m in feed(folder):
        mid = (m["topic"], m["partition"], m["offset"])
        if mid in seen or m["value"] is None or not m["value"].startswith(model.PREFIX):
            continue
        seen.add(mid)
        try:
            doc = json.loads(m["value"])
        except ValueError:
            continue
        listed = set()
        for f in doc.get("fields") or []:
            t = f.get("type")
            listed.add((f.get("name"), t if isinstance(t, str) else json.dumps(t, separators=(",", ":"))))
        pairs.update(listed)
    got = {(r["field_name"], r["field_type"]): r["announcements"] for r in monitor_jobs.announced_schema_fields(spark, data_dir(folder)).collect()}
    assert got == dict(pairs)


def _rename_edges(msgs):
    before, after = defaultdict(set), defaultdict(set)
    for m in msgs:
        outcome, rec = model.classify(m["value"])
        if outcome == "ignored" and rec["sequence"] is not None and rec["event_number"] is not None:
            before[(rec["sequence"], rec["event_number"] + 1)].add(rec["Contract_ID"])
        if outcome == "updated" and rec["sequence"] is not None and rec["event_number"] is not None:
            after[(rec["sequence"], rec["event_number"])].add(rec["Contract_ID"])
    edges = set()
    for k, olds in before.items():
        for a in olds:
            for b in after.get(k, ()):
                if a != b:
                    edges.add((k[0], a, b))
    return edges


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_rename_chains_brute_force(spark, folder):
    edges = _rename_edges(feed(folder))
    out = defaultdict(list)
    for s, a, b in edges:
        out[a].append((s, b))
    starts = {a for _, a, _ in edges} - {b for _, _, b in edges}
    expected = {}
    for start in starts:
        cur, last, hops, visited = start, None, 0, {start}
        while True:
            options = sorted(e for e in out[cur] if last is None or e[0] > last)
            if not options or options[0][1] in visited:
                break
            last, cur = options[0]
            visited.add(cur)
            hops += 1
        expected[start] = (cur, hops, last)
    got = {r["start_id"]: (r["final_id"], r["hops"], r["last_sequence"]) for r in history_jobs.key_rename_chains(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_count_daily_brute_force(spark, folder):
    import datetime as dt

    msgs = feed(folder)
    days = sorted({m["timestamp"].date() for m in msgs})
    expected = {}
    day = days[0]
    while day <= days[-1]:
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=msgs[0]["timestamp"].tzinfo)
        expected[day] = len(model.replay([m for m in msgs if m["timestamp"] < cutoff]))
        day += dt.timedelta(days=1)
    got = {r["day"]: r["live_contracts"] for r in history_jobs.live_count_daily(spark, data_dir(folder)).collect()}
    assert got == expected


def test_snapshot_to_changes_dense_sequence(spark):
    d = data_dir("sf0.001")
    rows = backfill_jobs.snapshot_to_changes(spark, d).collect()
    snap = snapshot_rows("sf0.001")
    assert sorted(r["sequence"] for r in rows) == list(range(len(snap)))
    assert all(r["sequence"] == r["event_number"] and r["event_type"] == "insert" for r in rows)
    by_key = {r["Contract_ID"]: r for r in rows}
    for s in snap:
        assert all(by_key[s["Contract_ID"]][c] == s[c] for c in model.ROW)


@pytest.mark.parametrize("job", [backfill_jobs.publish_changes, backfill_jobs.export_snapshot_changelog])
def test_published_messages_round_trip(spark, job):
    snap = {s["Contract_ID"]: s for s in snapshot_rows("odd")}
    rows = job(spark, data_dir("odd")).collect()
    assert len(rows) == len(snap)
    seqs = []
    for r in rows:
        outcome, rec = model.classify(r["value"])
        assert outcome == "inserted"
        decoded = json.loads(r["value"])
        row = snap[rec["Contract_ID"]]
        assert all(rec[c] == row[c] for c in model.ROW)
        assert all(c in decoded for c in model.ROW if row[c] is not None)
        assert all(c not in decoded for c in model.ROW if row[c] is None)
        seqs.append(rec["sequence"])
    assert sorted(seqs) == list(range(len(snap)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_roundtrip(spark, folder):
    row = backfill_jobs.backfill_roundtrip(spark, data_dir(folder)).collect()[0]
    n = len({s["Contract_ID"] for s in snapshot_rows(folder)})
    assert (row["expected"], row["found"], row["missing"]) == (n, n, 0)


def test_materialize_matches_replay(spark):
    for folder in FOLDERS:
        got = {r["Contract_ID"]: tuple(r[c] for c in model.ROW) for r in replica_jobs.materialize_contracts(spark, data_dir(folder)).collect()}
        assert got == model.replay(feed(folder))


def test_change_envelope_carries_labels_and_record(spark):
    from rowtide.plans import feed_jobs

    d = data_dir("odd")
    env = feed_jobs.change_envelope(spark, d).collect()
    labelled = [
        (rec, m)
        for m in feed("odd")
        for outcome, rec in [model.classify(m["value"])]
        if outcome in ("inserted", "updated", "deleted", "ignored", "invalid_key")
    ]
    assert len(env) == len(labelled)

    def label(*parts):
        return "-".join("null" if p is None else str(p) for p in parts)

    expected = sorted(
        (label(r["sequence"], r["event_number"], r["timestamp"], r["event_type"], r["Contract_ID"]),
         label(r["event_type"], r["Contract_ID"]), r["event_type"], r["Tags"])
        for r, _ in labelled
    )
    got = sorted((e["key"], e["processId"], e["eventName"], e["eventData"]["Tags"]) for e in env)
    assert got == expected


def test_kafka_starting_offsets_from_latest_commits(spark):
    import datetime as dt

    from rowtide.operators.monitoring import kafka_starting_offsets, resume_points
    from rowtide.sources.changelog import OFFSETS_SCHEMA

    t = dt.datetime(2026, 9, 7)
    # Made-up commits: a later commit moved partition 0 backwards (a reset).
    offsets = spark.createDataFrame(
        [
            (1, "contract-replicator", "feed", 0, 50, t),
            (2, "contract-replicator", "feed", 0, 40, t),
            (3, "contract-replicator", "feed", 1, 7, t),
            (4, "contract-auditor", "feed", 2, 99, t),
        ],
        OFFSETS_SCHEMA,
    )
    got = json.loads(kafka_starting_offsets(resume_points(offsets, "contract-replicator")))
    assert got == {"feed": {"0": 40, "1": 7}}
