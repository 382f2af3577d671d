"""Properties checked on random small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators.ordered import forward_fill, with_next, with_previous, with_row_no
from tablekit.plans import tickets

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@SETTINGS
@given(st.lists(keys, min_size=1, max_size=40))
def test_neighbours_match_brute_force(spark, key_list):
    rows = [(k, i, i * 10) for i, k in enumerate(key_list)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.t): (r.prev_v, r.next_v) for r in
           with_next(with_previous(df, ["k"], ["t"], ["v"]), ["k"], ["t"], ["v"]).collect()}
    for k, t, v in rows:
        same = [r for r in rows if r[0] == k]
        earlier = [r for r in same if r[1] < t]
        later = [r for r in same if r[1] > t]
        want = (max(earlier)[2] if earlier else None, min(later)[2] if later else None)
        assert got[t] == want


@SETTINGS
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=50))
def test_row_numbers_are_dense_and_ordered(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [(r.row_no, r.v) for r in with_row_no(df, ["v"]).orderBy("row_no").collect()]
    assert [n for n, _ in got] == list(range(len(values)))
    assert [v for _, v in got] == sorted(values)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=9)), min_size=1, max_size=40))
def test_forward_fill_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.v for r in forward_fill(df, ["v"], ["i"]).collect()}
    last = None
    for i, v in enumerate(values):
        last = v if v is not None else last
        assert got[i] == last


statuses = st.sampled_from(["new", "open", "pending", "hold", "solved", "closed", None])
log_rows = st.lists(st.tuples(st.integers(min_value=1, max_value=4), statuses, st.integers(min_value=0, max_value=60)),
                    min_size=1, max_size=25)


def _log(spark, rows):
    # Ticket rows made up for the test: ids, statuses and times are invented.
    start = dt.datetime(2024, 4, 14, 20, 0)
    raw = [(t, s, None, 1.0, (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")) for t, s, h in rows]
    return tickets.type_log(spark.createDataFrame(
        raw, "TICKET_ID bigint, VALUE_STATUS string, VALUE_PREVIOUS_VALUE string, Updater_id double, CREATED_AT string"))


@SETTINGS
@given(log_rows)
def test_lifecycle_completion_is_idempotent(spark, rows):
    once = tickets.complete_lifecycle(_log(spark, rows))
    twice = tickets.complete_lifecycle(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


@SETTINGS
@given(log_rows)
def test_backlog_equals_brute_force(spark, rows):
    completed = tickets.complete_lifecycle(_log(spark, rows))
    offsets = [tickets._hhmm_micros(t) for t in ("00:00", "07:00")]
    grid = tickets.daily_grid(spark, "2024-04-15", "2024-04-17", ["00:00", "07:00"])
    got = {r.snapshot_at: (r.open_tickets, r.new_tickets)
           for r in tickets.backlog(completed, grid, lambda ts: tickets._first_daily_point(ts, offsets)).collect()}
    rank = {s: i for i, s in enumerate(tickets.STATUS_ORDER)}
    data = completed.collect()
    for snap in got:
        latest = {}
        for r in sorted(data, key=lambda r: (r.created_at, rank.get(r.status, len(rank)),
                                             (r.status is not None, r.status or ""),
                                             (r.previous_status is not None, r.previous_status or ""),
                                             (r.updater_id is not None, r.updater_id or 0))):
            if r.created_at <= snap:
                latest[r.ticket_id] = r.status
        states = list(latest.values())
        assert got[snap] == (states.count("open"), states.count("new"))


record_rows = st.lists(st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from(["channel1", "channel2", None]),
                                 st.sampled_from(["en", "en_us", "es"]), st.sampled_from(["Area=account", "x=y"]),
                                 st.integers(min_value=0, max_value=200000), st.integers(min_value=0, max_value=99)),
                       min_size=1, max_size=30)


@SETTINGS
@given(record_rows)
def test_merging_records_keeps_the_points_total(spark, rows):
    from tablekit.plans import migration
    # Records and rules made up for the test.
    records = spark.createDataFrame(
        [(i, c, lang, cf, f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}", p) for i, c, lang, cf, s, p in rows],
        "id bigint, Channel string, Language string, CustomFields string, Duration string, PointsGained bigint")
    rules = spark.createDataFrame([(1, "Language", "en", "en-US"), (2, "Language", "en_us", "en-US")],
                                  "rule_no int, field string, source string, target string")
    grouped = migration.group_records(migration.map_records(records, rules)).collect()
    kept = [r for r in rows if r[1] is not None]
    assert sum(r.PointsGained for r in grouped) == sum(r[5] for r in kept)
    for r in grouped:
        assert r.TotalPointsGained == sum(k[5] for k in kept if k[0] == r.id)
    total_seconds = sum(int(h) * 3600 + int(m) * 60 + int(s) for h, m, s in (r.Duration.split(":") for r in grouped))
    assert total_seconds == sum(k[4] for k in kept)


message_rows = st.lists(st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from([7, 9, 5]),
                                  st.integers(min_value=0, max_value=20), st.sampled_from(["A", "B", None])),
                        min_size=1, max_size=30)


@SETTINGS
@given(message_rows)
def test_chat_summary_matches_brute_force(spark, rows):
    from tablekit.plans import chat
    # Chat messages made up for the test: customer 7, courier 9, support 5.
    base = dt.datetime(2024, 2, 1, 10, 0)
    msgs = [(i, o, 7, 9, sender, stage, base + dt.timedelta(seconds=s)) for i, (o, sender, s, stage) in enumerate(rows)]
    df = spark.createDataFrame(msgs, "index bigint, order_id bigint, customer_id bigint, courier_id bigint, "
                                     "from_id bigint, order_stage string, message_sent_time timestamp_ntz")
    orders = spark.createDataFrame([(1, "ABC")], "order_id bigint, city_code string")
    got = {r.order_id: r for r in chat.conversations(df, orders).collect()}
    for order in {m[1] for m in msgs}:
        mine = sorted((m for m in msgs if m[1] == order), key=lambda m: (m[6], m[0]))
        first = mine[0]
        others = [m for m in mine if m[4] != first[4]]
        r = got[order]
        assert r.first_message_by == ("customer" if first[4] == 7 else "courier")
        assert r.conversation_started_at == first[6]
        assert r.first_response_seconds == (int((others[0][6] - first[6]).total_seconds()) if others else None)
        assert r.courier_messages == sum(1 for m in mine if m[4] == 9)
        assert r.customer_messages == sum(1 for m in mine if m[4] == 7)
        assert r.last_message_order_stage == mine[-1][5]
        assert r.city_code == ("ABC" if order == 1 else None)


ticket_rows = st.lists(st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from(["new", "open", "hold", "solved"]),
                                 st.sampled_from(["new", "open", "hold", None]), st.sampled_from([1.0, 2.0, None]),
                                 st.integers(min_value=0, max_value=40)),
                       min_size=1, max_size=20)


@SETTINGS
@given(ticket_rows)
def test_ticket_times_match_brute_force(spark, rows):
    # Ticket rows made up for the test.
    start = dt.datetime(2024, 4, 20, 0, 0)
    raw = [(t, s, p, u, (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")) for t, s, p, u, h in rows]
    log = tickets.type_log(spark.createDataFrame(
        raw, "TICKET_ID bigint, VALUE_STATUS string, VALUE_PREVIOUS_VALUE string, Updater_id double, CREATED_AT string"))
    completed = tickets.complete_lifecycle(log).collect()
    got = sorted((r.ticket_id, r.created_at, r.total_minutes, r.waiting_minutes, r.first_reply_minutes)
                 for r in tickets.ticket_times(tickets.complete_lifecycle(log)).collect())
    rank = {s: i for i, s in enumerate(tickets.STATUS_ORDER)}
    key = lambda r: (r.created_at, rank.get(r.status, len(rank)), (r.status is not None, r.status or ""),
                     (r.previous_status is not None, r.previous_status or ""), (r.updater_id is not None, r.updater_id or 0))
    want = []
    for t in {r.ticket_id for r in completed}:
        mine = sorted((r for r in completed if r.ticket_id == t), key=key)
        steps = [(cur, (cur.created_at - prev.created_at).total_seconds() / 60, prev.updater_id)
                 for prev, cur in zip(mine, mine[1:])]
        solved = min(r.created_at for r in mine if r.status in ("solved", "closed"))
        waiting = [m for cur, m, _ in steps if cur.previous_status in ("new", "open", "hold")]
        replies = [m for cur, m, pu in steps if cur.previous_status == "new" and cur.updater_id is not None
                   and pu is not None and cur.updater_id != pu]
        for r in mine:
            if r.status == "new":
                want.append((t, r.created_at, (solved - r.created_at).total_seconds() / 60,
                             sum(waiting) if waiting else None, min(replies) if replies else None))
    assert got == sorted(want)
