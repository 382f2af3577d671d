"""Support tickets: service times, daily service levels and backlog.

Input is a status-change log, one row per transition of a ticket:
``TICKET_ID, VALUE_STATUS, VALUE_PREVIOUS_VALUE, Updater_id, CREATED_AT``.

* ``type_log`` gives it proper types (``ticket_id, status, previous_status,
  updater_id, created_at``).
* ``complete_lifecycle`` adds an opening ``new`` row to tickets that were
  opened before the log began and a closing ``solved`` row to tickets still
  open, so that every ticket has a start and an end.
* ``state_durations`` measures how long each previous state lasted.
* ``ticket_times`` gives per-opening total, waiting and first-reply minutes;
  ``daily_sla`` averages them per solved day; ``backlog`` counts open and new
  tickets on a grid of snapshot times.

Durations are kept in whole microseconds so that sums, averages and roundings
do not depend on how rows are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import parse_timestamp, parse_timestamp_or_null
from tablekit.operators.ordered import with_next, with_previous
from tablekit.operators.quality import require, rows_with_nulls as _rows_with_nulls
from tablekit.sources.sinks import replace_table
from tablekit.sources.tables import read_input

RAW_TABLE = "ticket_log"
CREATED_AT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
# Order of statuses that share one timestamp inside a ticket.
STATUS_ORDER = ("new", "open", "pending", "hold", "solved", "closed")
# Recorded previous statuses that count as waiting; statuses that end a ticket;
# statuses counted in the backlog; the default completion times.
WAITING_STATES = ("new", "open", "hold")
END_STATES = ("solved", "closed")
BACKLOG_STATES = ("open", "new")
DEFAULT_OPENED_AT = "2024-04-14 13:00:00"
DEFAULT_SOLVED_AT = "2024-05-01 13:00:00"
ADDED_UPDATER = -1
MICROS_PER_MINUTE = 60_000_000

TYPED_COLUMNS = ("ticket_id", "status", "previous_status", "updater_id", "created_at")


# --- typing and checks ---------------------------------------------------------

def type_log(raw: DataFrame) -> DataFrame:
    """Typed log. ``created_at`` accepts ``YYYY-MM-DD HH:MM:SS`` with a space or a
    ``T``; any other text fails the job. Repeated rows stay."""
    return raw.select(
        F.col("TICKET_ID").cast("long").alias("ticket_id"),
        F.col("VALUE_STATUS").alias("status"),
        F.col("VALUE_PREVIOUS_VALUE").alias("previous_status"),
        F.col("Updater_id").try_cast("long").alias("updater_id"),
        parse_timestamp("CREATED_AT", CREATED_AT_FORMATS, what="CREATED_AT").alias("created_at"))


def require_parseable(raw: DataFrame) -> None:
    """Fail before anything is written if a ``CREATED_AT`` text does not parse."""
    parsed = parse_timestamp_or_null("CREATED_AT", CREATED_AT_FORMATS)
    require(raw.select("CREATED_AT"),
            {"CREATED_AT is a timestamp": F.col("CREATED_AT").isNull() | parsed.isNotNull()})


def _status_rank(status: Column) -> Column:
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(status == F.lit(s), F.lit(i)).otherwise(rank)
    return rank


def row_order() -> list[Column]:
    """Order of rows inside a ticket: time, then the status order above, then
    the remaining columns so that exact repeats are adjacent."""
    return [F.col("created_at").asc(), _status_rank(F.col("status")).asc(),
            F.col("status").asc_nulls_first(), F.col("previous_status").asc_nulls_first(),
            F.col("updater_id").asc_nulls_first()]


# --- transformations -------------------------------------------------------------

def complete_lifecycle(log: DataFrame, opened_at: str = DEFAULT_OPENED_AT,
                       solved_at: str = DEFAULT_SOLVED_AT) -> DataFrame:
    """Typed log plus an added ``new`` row for tickets without one and an added
    ``solved`` row for tickets never solved or closed (updater -1, NULL previous
    status). Running it on its own output adds nothing. The log is not changed;
    the result is a new frame."""
    flags = log.groupBy("ticket_id").agg(
        F.coalesce(F.bool_or(F.col("status") == F.lit("new")), F.lit(False)).alias("has_new"),
        F.coalesce(F.bool_or(F.col("status").isin(*END_STATES)), F.lit(False)).alias("has_end"))

    def added(cond: str, status: str, at: str) -> DataFrame:
        return flags.where(~F.col(cond)).select(
            "ticket_id", F.lit(status).alias("status"),
            F.lit(None).cast("string").alias("previous_status"),
            F.lit(ADDED_UPDATER).cast("long").alias("updater_id"),
            F.lit(at).cast("timestamp_ntz").alias("created_at"))

    return (log.select(*TYPED_COLUMNS)
            .unionByName(added("has_new", "new", opened_at))
            .unionByName(added("has_end", "solved", solved_at)))


def _with_prev_micros(log: DataFrame) -> DataFrame:
    prev = with_previous(log, ["ticket_id"], row_order(), ["created_at", "updater_id"])
    return prev.withColumn(
        "prev_micros",
        F.timestamp_diff("MICROSECOND", F.col("prev_created_at"), F.col("created_at")))


def state_durations(log: DataFrame) -> DataFrame:
    """Per row: fractional minutes since the previous row of the ticket and that
    row's updater; NULL on a ticket's first row, 0 for exact repeats."""
    d = _with_prev_micros(log)
    return d.select(*TYPED_COLUMNS,
                    (F.col("prev_micros") / F.lit(float(MICROS_PER_MINUTE))).alias("prev_minutes"),
                    "prev_updater_id")


def ticket_times_micros(completed: DataFrame) -> DataFrame:
    """``ticket_times`` with the three metrics in whole microseconds."""
    d = _with_prev_micros(completed)
    per_ticket = d.groupBy("ticket_id").agg(
        F.min(F.when(F.col("status").isin(*END_STATES), F.col("created_at"))).alias("solved_at"),
        F.sum(F.when(F.col("previous_status").isin(*WAITING_STATES), F.col("prev_micros")))
        .alias("waiting_micros"),
        F.min(F.when((F.col("previous_status") == F.lit("new"))
                     & (F.col("updater_id") != F.col("prev_updater_id")), F.col("prev_micros")))
        .alias("first_reply_micros"))
    # Openings come from the same ranked rows, so the log is not completed twice.
    openings = d.where(F.col("status") == F.lit("new")).select("ticket_id", "created_at")
    return (openings.join(per_ticket, "ticket_id", "left")
            .withColumn("total_micros",
                        F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("solved_at"))))


def ticket_times(completed: DataFrame) -> DataFrame:
    """One row per ``new`` row: minutes to the ticket's earliest solved or closed
    row, minutes spent waiting (previous status new, open or hold, as recorded)
    and minutes to the first reply by someone other than the previous updater."""
    t = ticket_times_micros(completed)
    minutes = lambda c: (F.col(c) / F.lit(float(MICROS_PER_MINUTE))).alias(c.replace("_micros", "_minutes"))
    return t.select("ticket_id", "created_at", "solved_at", minutes("total_micros"),
                    minutes("waiting_micros"), minutes("first_reply_micros"))


def daily_sla(times_micros: DataFrame, min_minutes: float = 60) -> DataFrame:
    """Per solved day: the mean of each metric over the day's values of at least
    ``min_minutes``, rounded half away from zero to two places."""
    threshold = int(round(min_minutes * MICROS_PER_MINUTE))

    def mean_minutes(c: str, out: str) -> Column:
        qualifying = F.when(F.col(c) >= F.lit(threshold), F.col(c).cast("decimal(38,0)"))
        return F.round(F.avg(qualifying) / F.lit(MICROS_PER_MINUTE), 2).cast("double").alias(out)

    return (times_micros.where(F.col("solved_at").isNotNull())
            .groupBy(F.to_date("solved_at").alias("solved_date"))
            .agg(mean_minutes("total_micros", "avg_total_minutes"),
                 mean_minutes("waiting_micros", "avg_waiting_minutes"),
                 mean_minutes("first_reply_micros", "avg_first_reply_minutes")))


# --- backlog -----------------------------------------------------------------------

def _first_daily_point(ts: Column, offsets_micros: Sequence[int]) -> Column:
    """First time of the daily grid (times of day ``offsets_micros``) at or after ``ts``."""
    day = F.date_trunc("day", ts).cast("timestamp_ntz")
    tod = F.timestamp_diff("MICROSECOND", day, ts)
    offsets = sorted(offsets_micros)
    out = F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 + offsets[0]), day)
    for off in reversed(offsets):
        out = F.when(tod <= F.lit(off), F.timestamp_add("MICROSECOND", F.lit(off), day)).otherwise(out)
    return out


def backlog(completed: DataFrame, grid: DataFrame, first_point) -> DataFrame:
    """Open, new and total tickets at each snapshot of ``grid``.

    A ticket's state at a snapshot is the status of its last row at or before
    it. Each row's status holds from its time until the ticket's next row; it
    adds +1 at the first snapshot at or after its start and -1 at the first
    snapshot at or after its end. Summing those changes per snapshot and taking
    a running total over the (small) grid gives the counts, so the cost is
    rows plus snapshots, never their product.

    ``grid`` has one column ``snapshot_at``; ``first_point(ts)`` maps a time to
    the first grid time at or after it (beyond the grid is fine).
    """
    spans = with_next(completed, ["ticket_id"], row_order(), ["created_at"])
    spans = spans.where(F.col("status").isin(*BACKLOG_STATES))
    g0 = grid.agg(F.min("snapshot_at")).scalar()
    g1 = grid.agg(F.max("snapshot_at")).scalar()
    start = F.greatest(first_point(F.col("created_at")), g0)
    # greatest() skips NULL; a ticket's last row stays open-ended.
    end = F.when(F.col("next_created_at").isNotNull(),
                 F.greatest(first_point(F.col("next_created_at")), g0))
    is_open = (F.col("status") == F.lit("open")).cast("long")
    is_new = (F.col("status") == F.lit("new")).cast("long")
    edges = (spans.select(start.alias("s"), end.alias("e"), is_open.alias("o"), is_new.alias("n"))
             .where((F.col("e").isNull() | (F.col("s") < F.col("e"))) & (F.col("s") <= g1)))
    deltas = (edges.select(F.col("s").alias("snapshot_at"), "o", "n")
              .unionByName(edges.where(F.col("e").isNotNull() & (F.col("e") <= g1))
                           .select(F.col("e").alias("snapshot_at"), (-F.col("o")).alias("o"),
                                   (-F.col("n")).alias("n")))
              .groupBy("snapshot_at").agg(F.sum("o").alias("do"), F.sum("n").alias("dn")))
    w = Window.orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0)
    counted = (grid.join(deltas, "snapshot_at", "left")
               .select("snapshot_at",
                       F.sum(F.coalesce("do", F.lit(0))).over(w).cast("long").alias("open_tickets"),
                       F.sum(F.coalesce("dn", F.lit(0))).over(w).cast("long").alias("new_tickets")))
    return counted.withColumn("total_tickets", F.col("open_tickets") + F.col("new_tickets"))


def daily_grid(spark: SparkSession, start: str, end: str, times: Sequence[str]) -> DataFrame:
    """Snapshots every day from ``start`` to ``end`` at each ``HH:MM`` in ``times``."""
    from tablekit.functions import time_grid
    return spark.range(1).select(F.explode(time_grid(start, end, times)).alias("snapshot_at"))


def _hhmm_micros(t: str) -> int:
    h, m = t.split(":")[:2]
    return (int(h) * 60 + int(m)) * 60_000_000


def hourly_grid(completed: DataFrame) -> DataFrame:
    """Every whole hour from the hour of the first row to the hour of the last."""
    span = completed.agg(F.date_trunc("hour", F.min("created_at")).cast("timestamp_ntz").alias("a"),
                         F.date_trunc("hour", F.max("created_at")).cast("timestamp_ntz").alias("b"))
    return span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("snapshot_at"))


def _first_hour(ts: Column) -> Column:
    hour = F.date_trunc("hour", ts).cast("timestamp_ntz")
    return F.when(hour == ts, hour).otherwise(F.timestamp_add("HOUR", F.lit(1), hour))


# Updater ids of support agents (requesters have large ids, 999 is an automation account).
AGENT_IDS = (1001, 1200)


def agent_activity(typed: DataFrame, agents: tuple[int, int] = AGENT_IDS) -> DataFrame:
    """Per agent: status changes made, distinct tickets touched, first replies
    (a change out of ``new`` by someone other than the previous updater, as in
    the service-time metrics) and changes to solved or closed. Aggregated with
    partial aggregation, so a very busy agent is combined on every task."""
    d = _with_prev_micros(typed)
    first_reply = (F.col("previous_status") == F.lit("new")) & (F.col("updater_id") != F.col("prev_updater_id"))
    return (d.where(F.col("updater_id").between(*agents))
            .groupBy("updater_id")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("ticket_id").alias("tickets"),
                 F.count_if(F.coalesce(first_reply, F.lit(False))).alias("first_replies"),
                 F.count_if(F.col("status").isin(*END_STATES)).alias("solves")))


def log_checks(typed: DataFrame) -> DataFrame:
    """Tickets that break the preconditions of the service-time metrics, as
    ``(rule, ticket_id, violations)``: NULL status, more than one ``new`` row,
    more than one exit from ``new``, and a recorded previous status that differs
    from the status of the ticket's previous row."""
    per_ticket = typed.groupBy("ticket_id").agg(
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("status") == F.lit("new")).alias("several_new"),
        F.count_if(F.col("previous_status") == F.lit("new")).alias("several_exits_from_new"))
    prev = with_previous(typed, ["ticket_id"], row_order(), ["status", "created_at"])
    mismatch = (prev.where(F.col("prev_created_at").isNotNull()
                           & ~F.col("previous_status").eqNullSafe(F.col("prev_status")))
                .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit("previous_mismatch").alias("rule"), "ticket_id", "violations"))
    rules = [("null_status", 0), ("several_new", 1), ("several_exits_from_new", 1)]
    out = None
    for rule, allowed in rules:
        part = (per_ticket.where(F.col(rule) > F.lit(allowed))
                .select(F.lit(rule).alias("rule"), "ticket_id", F.col(rule).cast("long").alias("violations")))
        out = part if out is None else out.unionByName(part)
    return out.unionByName(mismatch.select("rule", "ticket_id", F.col("violations").cast("long")))


# --- jobs: (spark, root) -> DataFrame -------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, RAW_TABLE)


def _checked_typed(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    require_parseable(raw)
    return type_log(raw)


def ticket_load(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw log and store it as the ``tickets`` table (replacing the old
    one). Unparseable times fail the job before anything is written."""
    return replace_table(_checked_typed(spark, root), "tickets")


def ticket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of log records and of distinct tickets."""
    return _raw(spark, root).agg(F.count(F.lit(1)).alias("nb_records"),
                                 F.count_distinct("TICKET_ID").alias("nb_tickets"))


def ticket_complete_lifecycle(spark: SparkSession, root: str,
                              opened_at: str = DEFAULT_OPENED_AT,
                              solved_at: str = DEFAULT_SOLVED_AT) -> DataFrame:
    """The typed log with opening and closing rows added where missing."""
    return complete_lifecycle(type_log(_raw(spark, root)), opened_at, solved_at)


def ticket_state_durations(spark: SparkSession, root: str) -> DataFrame:
    """Minutes spent in the previous state, and who set it, for every log row."""
    return state_durations(type_log(_raw(spark, root)))


def ticket_times_job(spark: SparkSession, root: str, opened_at: str = DEFAULT_OPENED_AT,
                     solved_at: str = DEFAULT_SOLVED_AT) -> DataFrame:
    """Total, waiting and first-reply minutes per ticket opening."""
    return ticket_times(complete_lifecycle(type_log(_raw(spark, root)), opened_at, solved_at))


def ticket_daily_sla(spark: SparkSession, root: str, opened_at: str = DEFAULT_OPENED_AT,
                     solved_at: str = DEFAULT_SOLVED_AT, min_minutes: float = 60,
                     publish: bool = True) -> DataFrame:
    """Daily service-level report, stored as the ``ticket_daily_sla`` table.

    The log is typed and checked first; lifecycles are completed in the plan
    without touching the stored log."""
    typed = _checked_typed(spark, root)
    report = daily_sla(ticket_times_micros(complete_lifecycle(typed, opened_at, solved_at)),
                       min_minutes)
    return replace_table(report, "ticket_daily_sla") if publish else report


def ticket_backlog(spark: SparkSession, root: str, start: str = "2024-04-15",
                   end: str = "2024-04-30", times: Sequence[str] = ("00:00", "07:00"),
                   opened_at: str = DEFAULT_OPENED_AT, solved_at: str = DEFAULT_SOLVED_AT) -> DataFrame:
    """Open, new and total tickets at fixed times of day over a date range."""
    completed = complete_lifecycle(type_log(_raw(spark, root)), opened_at, solved_at)
    offsets = [_hhmm_micros(t) for t in times]
    return backlog(completed, daily_grid(spark, start, end, times),
                   lambda ts: _first_daily_point(ts, offsets))


def ticket_backlog_hourly(spark: SparkSession, root: str, opened_at: str = DEFAULT_OPENED_AT,
                          solved_at: str = DEFAULT_SOLVED_AT) -> DataFrame:
    """Open, new and total tickets at every hour over the span of the log."""
    completed = complete_lifecycle(type_log(_raw(spark, root)), opened_at, solved_at)
    return backlog(completed, hourly_grid(completed), _first_hour)


def ticket_agent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per support agent: changes made, tickets touched, first replies and solves."""
    return agent_activity(type_log(_raw(spark, root)))


def ticket_log_checks(spark: SparkSession, root: str) -> DataFrame:
    """Tickets that break the preconditions of the service-time metrics."""
    return log_checks(type_log(_raw(spark, root)))


def ticket_rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows with a missing value in any column."""
    return _rows_with_nulls(_raw(spark, root))
