"""Field activity: attendance, call plans, geofenced check-ins and visit sessions.

Requests come from the parsed request log and take effect in (ts,
request_id) order. Snapshot-only rules are column expressions over joins;
"first per key" rules use :func:`rules.first_wins`; the two rules whose
outcome depends on a sequence of earlier acceptances (taken sequence numbers
and outlets in a day's plan, the one open visit per rep) run as ordered folds
per (rep, day) and per rep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.operators.rules import (first_failed, first_wins, fold_groups, materialize, time_of_day_between,
                                       with_requester)
from routebook.schemas import DEFAULT_SETTINGS, EARTH_RADIUS_METERS, FieldSettings
from routebook.sources import requests as rq


def _coordinates_ok(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)


def haversine_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres: 2R·atan2(√a, √max(0, 1−a))."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_METERS) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(0.0), 1 - a)))


# --- attendance -----------------------------------------------------------------

def attendance_checkin(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Admit attendance check-ins: active rep, valid coordinates, within
    operating hours, first accepted per rep and calendar day; always PRESENT."""
    req = with_requester(rq.of_kind(parsed, "attendance_checkin"), t["staff"])
    lat, lon = rq.number("latitude"), rq.number("longitude")
    df = req.select("request_id", "ts", F.col("req_sales_id").alias("sales_id"), "req_rep_active",
                    F.to_date("ts").alias("attendance_date"), lat.alias("lat"), lon.alias("lon"),
                    F.round(rq.number("accuracy"), 2).try_cast("decimal(8,2)").alias("acc"))
    before = first_failed([
        ("rep_not_active", ~(F.col("sales_id").isNotNull() & F.coalesce(F.col("req_rep_active"), F.lit(False)))),
        ("invalid_coordinates", ~_coordinates_ok(F.col("lat"), F.col("lon"))),
        ("outside_hours", ~time_of_day_between(F.col("ts"), cfg.operational_start, cfg.operational_end)),
    ])
    decided = first_wins(df, ["sales_id", "attendance_date"], before, None, None, "already_checked_in")
    acc = F.col("accepted")
    return decided.select(
        "request_id", "accepted", "reason",
        F.when(acc, F.col("sales_id")).alias("sales_id"),
        F.when(acc, F.col("attendance_date")).alias("attendance_date"),
        F.when(acc, F.col("ts")).alias("checkin_at"),
        F.when(acc, F.lit("PRESENT")).alias("status"),
        F.when(acc, F.col("acc")).alias("accuracy"))


def attendance_checkout(parsed: DataFrame, t, checkins: DataFrame | None = None) -> DataFrame:
    """Admit attendance checkouts: an accepted check-in earlier the same day
    and no checkout accepted yet for that rep and day."""
    checkins = checkins if checkins is not None else attendance_checkin(parsed, t)
    ins = (checkins.filter("accepted")
           .select("sales_id", "attendance_date", F.col("checkin_at").alias("in_ts"),
                   F.col("request_id").alias("in_id")))
    req = with_requester(rq.of_kind(parsed, "attendance_checkout"), t["staff"])
    df = (req.select("request_id", "ts", F.col("req_sales_id").alias("sales_id"), "req_rep_active",
                     F.to_date("ts").alias("attendance_date"))
          .join(ins, ["sales_id", "attendance_date"], "left"))
    before = first_failed([
        ("rep_not_active", ~(F.col("sales_id").isNotNull() & F.coalesce(F.col("req_rep_active"), F.lit(False)))),
        ("no_checkin", ~(F.col("in_ts").isNotNull()
                         & (F.struct(F.col("in_ts"), F.col("in_id")) < F.struct(F.col("ts"), F.col("request_id"))))),
    ])
    decided = first_wins(df, ["sales_id", "attendance_date"], before, None, None, "already_checked_out")
    return decided.select("request_id", "accepted", "reason", "sales_id", "attendance_date",
                          F.when(F.col("accepted"), F.col("ts")).alias("checkout_at"))


def attendance_status(parsed: DataFrame, t, day) -> DataFrame:
    """Each active rep's attendance for ``day``: PRESENT with check-in and
    checkout times, or all NULL without an accepted check-in."""
    checkins = attendance_checkin(parsed, t)
    ins = (checkins.filter(F.col("accepted") & (F.col("attendance_date") == F.lit(day)))
           .select("sales_id", "status", "checkin_at"))
    outs = (attendance_checkout(parsed, t, checkins)
            .filter(F.col("accepted") & (F.col("attendance_date") == F.lit(day)))
            .select("sales_id", "checkout_at"))
    reps = t["staff"].filter(F.col("sales_id").isNotNull() & F.col("rep_active")).select(
        "sales_id", F.col("rep_name").alias("name"))
    return (reps.join(ins, "sales_id", "left").join(outs, "sales_id", "left")
            .select("sales_id", "name", "status", "checkin_at",
                    F.when(F.col("checkin_at").isNotNull(), F.col("checkout_at")).alias("checkout_at"))
            .orderBy("sales_id"))


# --- call plans ------------------------------------------------------------------

def _active_assignments(outlets: DataFrame) -> DataFrame:
    return (outlets.select(F.col("id").alias("outlet_id"), F.explode("assignments").alias("a"))
            .filter(F.coalesce(F.col("a.is_active"), F.lit(False)))
            .select("outlet_id", F.col("a.sales_id").alias("sales_id")).distinct()
            .withColumn("assigned", F.lit(True)))


def _plan_fold(rows):
    seqs, outs = set(), set()
    for row in rows:
        if row.sequence_no in seqs:
            yield (row.request_id, False, "sequence_taken")
        elif row.outlet_id in outs:
            yield (row.request_id, False, "outlet_taken")
        else:
            seqs.add(row.sequence_no)
            outs.add(row.outlet_id)
            yield (row.request_id, True, None)


def admit_plan_calls(parsed: DataFrame, t) -> DataFrame:
    """Admit planned calls: real date, readable positive ids, sequence ≥ 1,
    an active assignment, then neither the sequence nor the outlet already
    taken that day by the rep (an ordered fold per rep and day)."""
    req = rq.of_kind(parsed, "plan_call")
    df = req.select("request_id", "ts",
                    rq.strict_date(rq.text("date")).alias("plan_date"),
                    rq.integer("sales_id").alias("sales_id"), rq.integer("outlet_id").alias("outlet_id"),
                    rq.integer("sequence_no").alias("sequence_no"))
    df = df.join(_active_assignments(t["outlets"]), ["outlet_id", "sales_id"], "left")
    stateless = first_failed([
        ("invalid_date", F.col("plan_date").isNull()),
        ("invalid_ids", ~((F.col("sales_id") > 0) & (F.col("outlet_id") > 0))),
        ("invalid_sequence", ~(F.col("sequence_no") >= 1)),
        ("not_assigned", ~F.coalesce(F.col("assigned"), F.lit(False))),
    ])
    df = df.withColumn("stateless", stateless)
    folded = fold_groups(df.filter(F.col("stateless").isNull())
                         .select("sales_id", "plan_date", "request_id", "ts", "sequence_no", "outlet_id"),
                         ["sales_id", "plan_date"], ["ts", "request_id"], _plan_fold,
                         "request_id long, accepted boolean, reason string")
    out = df.join(folded, "request_id", "left")
    return out.select("request_id", F.coalesce("accepted", F.lit(False)).alias("accepted"),
                      F.coalesce("stateless", "reason").alias("reason"),
                      "sales_id", "plan_date", "outlet_id", "sequence_no")


def daily_call_plan(parsed: DataFrame, t, day, sales_id: int | None = None) -> DataFrame:
    """A day's accepted plan calls with outlet details, by rep then sequence."""
    calls = admit_plan_calls(parsed, t).filter(F.col("accepted") & (F.col("plan_date") == F.lit(day)))
    if sales_id is not None:
        calls = calls.filter(F.col("sales_id") == F.lit(sales_id))
    outlets = t["outlets"].select(F.col("id").alias("outlet_id"), "code", "name", "city", "district",
                                  "latitude", "longitude", "channel")
    return (calls.join(outlets, "outlet_id")
            .select("sales_id", "sequence_no", "outlet_id", "code", "name", "city", "district",
                    "latitude", "longitude", "channel", F.lit("PLANNED").alias("status"))
            .orderBy("sales_id", "sequence_no"))


# --- check-ins -----------------------------------------------------------------------

def _checkin_frame(parsed: DataFrame, t) -> DataFrame:
    req = with_requester(rq.of_kind(parsed, "visit_checkin"), t["staff"])
    outlets = t["outlets"].select(F.col("id").alias("outlet_id"), F.col("latitude").alias("o_lat"),
                                  F.col("longitude").alias("o_lon"), F.col("is_active").alias("o_active"))
    df = req.select("request_id", "ts", "user_id", "req_sales_id", "req_rep_active",
                    rq.number("latitude").alias("lat"), rq.number("longitude").alias("lon"),
                    rq.text("accuracy_meters").alias("acc_text"), rq.number("accuracy_meters").alias("acc"),
                    rq.text("outlet_id").alias("outlet_text"), rq.integer("outlet_id").alias("outlet_id"),
                    rq.text("photo_path").alias("photo_path"), rq.flag("mock_location_detected").alias("mock"))
    return df.join(outlets, "outlet_id", "left")


def geofence_checkins(parsed: DataFrame, t) -> DataFrame:
    """Haversine distance from each readable check-in to its (existing)
    outlet, and whether the unrounded distance is within the radius."""
    df = _checkin_frame(parsed, t).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                                          & F.col("o_lat").isNotNull())
    d = haversine_meters(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    return df.select("request_id", "outlet_id", d.alias("distance_meters"),
                     (d <= F.lit(DEFAULT_SETTINGS.checkin_radius_meters)).alias("within_radius"))


def _checkin_rules(cfg: FieldSettings) -> list[tuple[str, Column]]:
    # An unreadable accuracy (NaN, text) counts as absent, like an empty one.
    acc_empty = F.col("acc").isNull()
    path = F.col("photo_path")
    distance = haversine_meters(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    assigned = F.coalesce(F.col("assigned"), F.lit(False))
    return [
        ("invalid_coordinates", ~_coordinates_ok(F.col("lat"), F.col("lon"))),
        ("invalid_accuracy", ~(acc_empty | (F.col("acc") >= 0))),
        ("missing_outlet_or_photo", ~(F.coalesce(F.btrim(F.col("outlet_text")) != "", F.lit(False))
                                      & F.coalesce(F.btrim(path) != "", F.lit(False)))),
        ("unsafe_photo_path", path.contains("..") | path.startswith("/") | path.rlike(r"^[A-Za-z]:")),
        ("outside_hours", ~time_of_day_between(F.col("ts"), cfg.operational_start, cfg.operational_end)),
        ("mock_location", F.col("mock") & F.lit(cfg.fake_gps_block_enabled)),
        ("outlet_not_active", ~F.coalesce(F.col("o_active"), F.lit(False))),
        ("not_assigned", ~assigned),
        ("outside_radius", ~(distance <= F.lit(cfg.checkin_radius_meters))),
        ("rep_not_active", ~(F.col("req_sales_id").isNotNull() & F.coalesce(F.col("req_rep_active"), F.lit(False)))),
    ]


def _checkins_with_rules(parsed: DataFrame, t, cfg: FieldSettings) -> DataFrame:
    df = _checkin_frame(parsed, t)
    assigned = _active_assignments(t["outlets"]).withColumnRenamed("sales_id", "req_sales_id")
    df = df.join(assigned, ["outlet_id", "req_sales_id"], "left")
    distance = haversine_meters(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    return df.withColumn("reason", first_failed(_checkin_rules(cfg))).withColumn("distance", distance)


def validate_checkins(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Validate visit check-ins (coordinates, accuracy, outlet and photo,
    safe path, hours, mock GPS, active outlet and assignment, geofence,
    active rep). Open-visit conflicts are decided by visit sessions."""
    df = _checkins_with_rules(parsed, t, cfg)
    return df.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def impossible_travel(t, max_speed_kmh: float) -> DataFrame:
    """Check-ins that a rep could not have reached in time from the one before.

    Two check-ins at the same moment have no speed; they are reported when they
    lie further apart than the check-in radius.
    """
    before = Window.partitionBy("sales_id").orderBy("checkin_at", "visit_id")
    here = t["visits"].select(F.col("id").alias("visit_id"), "sales_id", "checkin_at",
                              F.col("checkin_latitude").alias("lat"), F.col("checkin_longitude").alias("lon"))
    pairs = here.select("*", F.lag(F.struct("visit_id", "checkin_at", "lat", "lon")).over(before).alias("last"))
    moved = pairs.filter("last IS NOT NULL").select(
        "visit_id", F.col("last.visit_id").alias("previous_visit_id"), "sales_id",
        haversine_meters(F.col("last.lat"), F.col("last.lon"), F.col("lat"), F.col("lon")).alias("distance_meters"),
        ((_micros(F.col("checkin_at")) - _micros(F.col("last.checkin_at"))) / 1e6).alias("elapsed_seconds"))
    speed = F.try_divide("distance_meters", "elapsed_seconds") * 3.6
    at_once = (F.col("elapsed_seconds") == 0) & (F.col("distance_meters") > DEFAULT_SETTINGS.checkin_radius_meters)
    return moved.withColumn("speed_kmh", speed).filter((F.col("speed_kmh") > max_speed_kmh) | at_once)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


# --- visit sessions --------------------------------------------------------------------

def _whole_seconds(ts: Column) -> Column:
    return F.unix_seconds(F.date_trunc("second", ts).cast("timestamp")).cast("bigint")


def _session_fold(minimum_seconds: int):
    """Ordered pass over one rep's events: snapshot open visits, check-ins, checkouts.

    A rep may start with several open visits. A checkout is for the newest, and
    a new check-in needs all of them closed.
    """

    def step(rows):
        opened = {}  # visit_id -> check-in second
        for row in rows:
            if row.kind == "open":
                opened[row.request_id] = row.sec
                continue
            newest = max(opened, default=None)
            elapsed = None if newest is None else int(row.sec - opened[newest])
            if not row.ok:
                visit = newest if row.kind == "checkout" else None
                yield (row.request_id, row.kind, False, row.reason, visit, elapsed if visit is not None else None, None)
            elif row.kind == "checkin":
                if newest is None:
                    opened[row.request_id] = row.sec
                    yield (row.request_id, row.kind, True, None, row.request_id, None, None)
                else:
                    yield (row.request_id, row.kind, False, "visit_already_open", newest, None, None)
            elif newest is None:
                yield (row.request_id, row.kind, False, "no_open_visit", None, None, None)
            elif elapsed >= minimum_seconds:
                del opened[newest]
                yield (row.request_id, row.kind, True, None, newest, elapsed, newest)
            else:
                yield (row.request_id, row.kind, False, "visit_too_short", newest, elapsed, None)

    return step


SESSION_EVENT_SCHEMA = ("request_id long, kind string, accepted boolean, reason string, visit_id long, "
                        "duration long, closes long")


def session_events(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per check-in and checkout request: the visit-session verdict.

    Runs one ordered fold per rep over the rep's snapshot open visits (if
    any), its valid check-ins and its checkouts. Columns: request_id, kind,
    sales_id, ts, accepted, reason, visit_id, duration (whole seconds since
    the visit's check-in) and closes (the visit a checkout completed).
    """
    checkins = (_checkins_with_rules(parsed, t, cfg)
                .select("request_id", "ts", F.col("req_sales_id").alias("sales_id"),
                        F.lit("checkin").alias("kind"), F.col("reason").isNull().alias("ok"), "reason"))
    outs = with_requester(rq.of_kind(parsed, "visit_checkout"), t["staff"])
    checkouts = outs.select("request_id", "ts", F.col("req_sales_id").alias("sales_id"),
                            F.lit("checkout").alias("kind"),
                            _coordinates_ok(rq.number("latitude"), rq.number("longitude")).alias("ok"),
                            F.when(~_coordinates_ok(rq.number("latitude"), rq.number("longitude")),
                                   F.lit("invalid_coordinates")).alias("reason"))
    snapshot_open = (t["visits"].filter(F.col("status") == "ACTIVE")
                     .select(F.col("id").alias("request_id"), F.col("checkin_at").alias("ts"), "sales_id",
                             F.lit("open").alias("kind"), F.lit(True).alias("ok"),
                             F.lit(None).cast("string").alias("reason")))
    events = checkins.unionByName(checkouts).unionByName(snapshot_open)
    events = events.withColumn("sec", _whole_seconds(F.col("ts"))).withColumn(
        "rank", F.when(F.col("kind") == "open", 0).otherwise(1))
    with_rep = events.filter(F.col("sales_id").isNotNull())
    folded = fold_groups(with_rep, ["sales_id"], ["rank", "ts", "request_id"],
                         _session_fold(cfg.minimum_visit_minutes * 60), SESSION_EVENT_SCHEMA)
    no_rep = (events.filter(F.col("sales_id").isNull() & (F.col("kind") != "open"))
              .select("request_id", "kind", F.lit(False).alias("accepted"),
                      F.coalesce("reason", F.lit("no_open_visit")).alias("reason"),
                      F.lit(None).cast("long").alias("visit_id"), F.lit(None).cast("long").alias("duration"),
                      F.lit(None).cast("long").alias("closes")))
    facts = events.filter(F.col("kind") != "open").select("request_id", "sales_id", "ts")
    return materialize(folded.unionByName(no_rep).join(facts, "request_id"))


def validate_checkouts(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS,
                       events: DataFrame | None = None) -> DataFrame:
    """Checkout verdicts: valid coordinates, an open visit at that moment,
    and at least the minimum visit length; elapsed and remaining seconds."""
    events = events if events is not None else session_events(parsed, t, cfg)
    minimum = cfg.minimum_visit_minutes * 60
    out = events.filter(F.col("kind") == "checkout")
    return out.select("request_id", "accepted", "reason", "visit_id",
                      F.col("duration").alias("duration_seconds"),
                      F.when(F.col("duration").isNotNull(),
                             F.greatest(F.lit(0), F.lit(minimum) - F.col("duration")).cast("bigint"))
                      .alias("remaining_seconds"))


def visit_sessions(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS,
                   events: DataFrame | None = None) -> DataFrame:
    """Visits opened by the log: one row per accepted check-in, completed by
    the checkout that closed it (if any)."""
    events = events if events is not None else session_events(parsed, t, cfg)
    opened = events.filter((F.col("kind") == "checkin") & F.col("accepted")).select(
        F.col("request_id").alias("visit_id"), "sales_id", F.col("ts").alias("checkin_at"))
    closes = events.filter((F.col("kind") == "checkout") & F.col("closes").isNotNull()).select(
        F.col("closes").alias("visit_id"), F.col("ts").alias("checkout_at"))
    details = (_checkins_with_rules(parsed, t, cfg)
               .select(F.col("request_id").alias("visit_id"), "outlet_id", "distance", "lat", "lon",
                       "photo_path"))
    return (opened.join(closes, "visit_id", "left").join(details, "visit_id")
            .select("visit_id", "sales_id", "outlet_id", F.to_date("checkin_at").alias("visit_date"),
                    "checkin_at", "checkout_at",
                    F.when(F.col("checkout_at").isNotNull(), "COMPLETED").otherwise("ACTIVE").alias("status"),
                    F.round(F.col("distance"), 2).cast("decimal(10,2)").alias("distance_meters")))


def visit_intervals(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS,
                    events: DataFrame | None = None) -> DataFrame:
    """Every visit (snapshot and log-opened) with the span in which it was open.

    Columns: visit_id, sales_id, outlet_id, open_ts, open_id, close_ts,
    close_id (NULL while open). Snapshot visits not ACTIVE were closed before
    the log began; snapshot ACTIVE ones close at the log checkout that
    completed them, if any.
    """
    events = events if events is not None else session_events(parsed, t, cfg)
    closes = events.filter((F.col("kind") == "checkout") & F.col("closes").isNotNull()).select(
        F.col("closes").alias("visit_id"), F.col("ts").alias("close_ts"), F.col("request_id").alias("close_id"))
    snap = t["visits"].select(
        F.col("id").alias("visit_id"), "sales_id", "outlet_id", F.col("checkin_at").alias("open_ts"),
        F.lit(None).cast("long").alias("open_id"), F.col("status").alias("snap_status"),
        F.coalesce("checkout_at", "checkin_at").alias("snap_close"))
    snap = (snap.join(closes, "visit_id", "left")
            .select("visit_id", "sales_id", "outlet_id", "open_ts", "open_id",
                    F.when(F.col("snap_status") == "ACTIVE", F.col("close_ts")).otherwise(F.col("snap_close"))
                    .alias("close_ts"),
                    F.when(F.col("snap_status") == "ACTIVE", F.col("close_id")).alias("close_id")))
    log = visit_sessions(parsed, t, cfg, events).select(
        "visit_id", "sales_id", "outlet_id", F.col("checkin_at").alias("open_ts"),
        F.col("visit_id").alias("open_id"), "checkout_at")
    log = log.join(closes, "visit_id", "left").select("visit_id", "sales_id", "outlet_id", "open_ts", "open_id",
                                                      "close_ts", "close_id")
    return snap.unionByName(log)


def visit_trail(t) -> DataFrame:
    """Activity trail of snapshot visits: a CHECKIN row per visit (with its
    photo) and a CHECKOUT row per completed visit with a checkout time."""
    v = t["visits"]
    checkin = v.select(F.col("id").alias("visit_id"), F.lit("CHECKIN").alias("activity_type"),
                       F.col("checkin_at").alias("at"), F.col("checkin_latitude").alias("latitude"),
                       F.col("checkin_longitude").alias("longitude"),
                       F.col("checkin_photo_path").alias("photo_path"))
    checkout = (v.filter((F.col("status") == "COMPLETED") & F.col("checkout_at").isNotNull())
                .select(F.col("id").alias("visit_id"), F.lit("CHECKOUT").alias("activity_type"),
                        F.col("checkout_at").alias("at"), F.col("checkout_latitude").alias("latitude"),
                        F.col("checkout_longitude").alias("longitude"),
                        F.lit(None).cast("string").alias("photo_path")))
    return checkin.unionByName(checkout)


def active_visits(t) -> DataFrame:
    """Snapshot ACTIVE visits whose outlet exists, with the outlet's code and name."""
    outlets = t["outlets"].select(F.col("id").alias("outlet_id"), F.col("code").alias("outlet_code"),
                                  F.col("name").alias("outlet_name"))
    return (t["visits"].filter(F.col("status") == "ACTIVE")
            .select(F.col("id").alias("visit_id"), "sales_id", "outlet_id", "checkin_at")
            .join(outlets, "outlet_id")
            .select("visit_id", "sales_id", "outlet_id", "outlet_code", "outlet_name", "checkin_at"))


# Reference SQL (DuckDB).
VISIT_TRAIL_SQL = """
SELECT id AS visit_id, 'CHECKIN' AS activity_type, checkin_at AS at, checkin_latitude AS latitude,
       checkin_longitude AS longitude, checkin_photo_path AS photo_path FROM visits
UNION ALL
SELECT id, 'CHECKOUT', checkout_at, checkout_latitude, checkout_longitude, NULL FROM visits
WHERE status = 'COMPLETED' AND checkout_at IS NOT NULL
"""

ACTIVE_VISITS_SQL = """
SELECT v.id AS visit_id, v.sales_id, v.outlet_id, o.code AS outlet_code, o.name AS outlet_name, v.checkin_at
FROM visits v JOIN outlets o ON o.id = v.outlet_id WHERE v.status = 'ACTIVE'
"""


def plan_call_adherence(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Was each accepted planned call visited?

    One row per accepted plan call: the rep's first check-in at that outlet
    on the planned day (snapshot visits and visits opened in the log), and
    whether there was one. Visits are aggregated by (rep, outlet, day) before
    the join, so a busy outlet costs one row per rep and day.
    """
    calls = admit_plan_calls(parsed, t).filter("accepted").select(
        "sales_id", "plan_date", "sequence_no", "outlet_id")
    visits = (visit_intervals(parsed, t, cfg)
              .groupBy("sales_id", "outlet_id", F.to_date("open_ts").alias("plan_date"))
              .agg(F.min("open_ts").alias("first_checkin_at")))
    return (calls.join(visits, ["sales_id", "outlet_id", "plan_date"], "left")
            .select("sales_id", "plan_date", "sequence_no", "outlet_id",
                    F.col("first_checkin_at").isNotNull().alias("visited"), "first_checkin_at")
            .orderBy("sales_id", "plan_date", "sequence_no"))


def unplanned_visits(parsed: DataFrame, t, cfg: FieldSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Visits (snapshot and opened in the log) on days that have accepted
    plan calls, whose outlet was not among that rep's planned stops that day.

    Only days covered by the request log's plans are considered; a rep with
    no plan for a day has no unplanned visits that day.
    """
    calls = admit_plan_calls(parsed, t).filter("accepted").select(
        "sales_id", "plan_date", "outlet_id").distinct()
    planned_days = calls.select("sales_id", "plan_date").distinct()
    visits = visit_intervals(parsed, t, cfg).select(
        "visit_id", "sales_id", "outlet_id", F.to_date("open_ts").alias("plan_date"),
        F.col("open_ts").alias("checkin_at"))
    return (visits.join(planned_days, ["sales_id", "plan_date"])
            .join(calls, ["sales_id", "plan_date", "outlet_id"], "left_anti")
            .select("visit_id", "sales_id", F.col("plan_date").alias("visit_date"), "outlet_id", "checkin_at")
            .orderBy("sales_id", "visit_date", "checkin_at", "visit_id"))

IMPOSSIBLE_TRAVEL_SQL = """
WITH pairs AS (
  SELECT id, lag(id) OVER w AS last_id, sales_id, checkin_at, lag(checkin_at) OVER w AS last_at,
         radians(checkin_latitude::DOUBLE) AS lat, radians(lag(checkin_latitude) OVER w::DOUBLE) AS last_lat,
         radians(checkin_longitude::DOUBLE) AS lon, radians(lag(checkin_longitude) OVER w::DOUBLE) AS last_lon
  FROM visits WINDOW w AS (PARTITION BY sales_id ORDER BY checkin_at, id)
), moved AS (
  SELECT id AS visit_id, last_id AS previous_visit_id, sales_id,
         2 * 6371000 * asin(least(1, sqrt(sin((lat - last_lat) / 2) ^ 2
           + cos(lat) * cos(last_lat) * sin((lon - last_lon) / 2) ^ 2))) AS distance_meters,
         date_diff('microsecond', last_at, checkin_at) / 1e6 AS elapsed_seconds
  FROM pairs WHERE last_id IS NOT NULL
)
SELECT *, distance_meters / nullif(elapsed_seconds, 0) * 3.6 AS speed_kmh FROM moved
WHERE distance_meters / nullif(elapsed_seconds, 0) * 3.6 > {max_speed_kmh}
   OR (elapsed_seconds = 0 AND distance_meters > 100)
"""
