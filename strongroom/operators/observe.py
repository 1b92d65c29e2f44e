"""Reports over the platform's audit log and table lineage log.

Top-k reports use ordering plus limit, which plans as a per-partition top-k
merged in one task, never a global sort. Per-principal reports aggregate
map-side first, because a service principal alone produces about a third of
all audit events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.conform import latest_per_key
from strongroom.plans.graph import earliest_arrivals, transitive_closure


def _object_name() -> F.Column:
    return F.col("request_params")["full_name_arg"]


def _email() -> F.Column:
    return F.col("user_identity")["email"]


def recent_audit_events(audit: DataFrame, service: str = "catalog", prefix: str = "corebank",
                        k: int = 100) -> DataFrame:
    """The newest ``k`` events of ``service`` whose object name starts with ``prefix``."""
    hits = audit.where((F.col("service_name") == service) & _object_name().startswith(prefix))
    rows = hits.select("event_time", _email().alias("user_email"), "action_name",
                       _object_name().alias("object_name"))
    # remaining columns break ties at the k-th time, so reruns list the same rows
    return rows.orderBy(F.col("event_time").desc(), *[F.col(c).asc_nulls_first() for c in
                                                     ["user_email", "action_name", "object_name"]]).limit(k)


def recent_lineage(lineage: DataFrame, catalog: str = "corebank", k: int = 200) -> DataFrame:
    """The newest ``k`` lineage edges whose target lies in ``catalog``."""
    cols = ["source_table_full_name", "target_table_full_name", "source_type", "target_type"]
    rows = lineage.where(F.col("target_table_catalog") == catalog).select(*cols, "event_time")
    return rows.orderBy(F.col("event_time").desc(), *[F.col(c).asc_nulls_first() for c in cols]).limit(k)


def latest_event_per_principal(audit: DataFrame) -> DataFrame:
    """Each principal's most recent event: time, service, action and object."""
    events = audit.where(_email().isNotNull()).select(
        _email().alias("principal"), "event_time", "service_name", "action_name",
        _object_name().alias("object_name"))
    return latest_per_key(events, ["principal"], "event_time")


def distinct_events(audit: DataFrame, *columns) -> DataFrame:
    """One row per event id, projected to ``columns``.

    Repeated deliveries of an event are identical rows, so dropping duplicate
    projected rows (with ``event_id`` among them) is the same as keeping one
    row per event id. Grouping on plain columns stays a hash aggregate that
    combines map-side, where deduplicating on the id alone would carry the
    nested columns through a sort.
    """
    return audit.select(F.col("event_id"), *columns).distinct()


def access_denied_events(audit: DataFrame) -> DataFrame:
    """Per principal and day: denied (403) events and distinct objects attempted."""
    denied = distinct_events(audit.where(F.col("status_code") == 403),
                             _email().alias("principal"), F.to_date("event_time").alias("event_date"),
                             _object_name().alias("object_name"))
    return denied.groupBy("principal", "event_date").agg(
        F.count(F.lit(1)).alias("denied_count"),
        F.count_distinct("object_name").alias("distinct_objects"))


def audit_activity_by_principal_day(audit: DataFrame) -> DataFrame:
    """Per principal, day and service: events, distinct actions, failures (status ≥ 400)."""
    events = distinct_events(audit, _email().alias("principal"),
                             F.to_date("event_time").alias("event_date"), "service_name",
                             "action_name", "status_code")
    return events.groupBy("principal", "event_date", "service_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("action_name").alias("actions"),
        F.count_if(F.col("status_code") >= 400).alias("failures"))


def unused_read_grants(access: DataFrame, audit: DataFrame) -> DataFrame:
    """Readable principal and table pairs with no successful audit event on the table."""
    used = (audit.where((F.col("status_code") == 200) & _email().isNotNull()
                        & _object_name().isNotNull())
            .select(_email().alias("principal"), _object_name().alias("full_name")).distinct())
    full = F.concat_ws(".", "table_catalog", "table_schema", "table_name")
    pairs = access.withColumn("full_name", full)
    return pairs.join(used, ["principal", "full_name"], "left_anti").drop("full_name")


EDGE_KEY = ["source_table_full_name", "source_type", "target_table_full_name", "target_type",
            "target_table_catalog"]


def grant_usage(grants: DataFrame, decisions: DataFrame, audit: DataFrame) -> DataFrame:
    """Per privilege in effect: accesses it allowed, by how many principals, and the last time.

    Decisions meet their events by event id, which spreads evenly, and are
    added up per grant and principal before anything is grouped by grant.
    """
    grant = ["grantee", "privilege_type", "table_catalog", "table_schema", "table_name"]
    events = audit.groupBy("event_id").agg(F.max(_email()).alias("email"), F.max("event_time").alias("event_time"))
    used = (decisions.where(F.col("grantee").isNotNull()).select("event_id", *grant)
            .join(events, "event_id", "left").distinct())
    usage = (used.groupBy(*grant, "email").agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("at"))
             .groupBy(*[F.col(c).alias(f"_{c}") for c in grant])
             .agg(F.sum("n").alias("uses"), F.count("email").alias("principals"), F.max("at").alias("last_used_at")))
    same = F.lit(True)
    for c in grant:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return grants.select(*grant).distinct().join(usage, same, "left").select(
        *grant, F.coalesce("uses", F.lit(0)).cast("long").alias("uses"),
        F.coalesce("principals", F.lit(0)).cast("long").alias("principals"), "last_used_at")


def lineage_edge_summary(lineage: DataFrame) -> DataFrame:
    """Distinct edges with their observation count, distinct runs and first and last time."""
    return lineage.groupBy(*EDGE_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("entity_run_id").alias("runs"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def latest_lineage_per_table(lineage: DataFrame) -> DataFrame:
    """Per target table: last write time, a run at that time, all sources, edge rows."""
    df = lineage.where(F.col("target_table_full_name").isNotNull())
    return df.groupBy("target_table_full_name").agg(
        F.max("event_time").alias("last_written"),
        # the greatest run id among the rows at the latest time
        F.max(F.struct("event_time", "entity_run_id"))["entity_run_id"].alias("last_run_id"),
        F.sort_array(F.collect_set("source_table_full_name")).alias("sources"),
        F.count(F.lit(1)).alias("edge_rows"))


def lineage_closure(lineage: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every (upstream, downstream) pair joined by a directed path, with the fewest hops."""
    edges = (lineage.where(F.col("source_table_full_name").isNotNull()
                           & F.col("target_table_full_name").isNotNull())
             .select(F.col("source_table_full_name").alias("src"),
                     F.col("target_table_full_name").alias("dst")).distinct())
    return transitive_closure(edges, checkpoint=checkpoint).select(
        F.col("src").alias("upstream"), F.col("dst").alias("downstream"),
        F.col("hops").cast("int").alias("hops"))


def incident_impact(lineage: DataFrame, audit: DataFrame, table: str, since: str) -> DataFrame:
    """Every table that bad data in ``table`` has reached since ``since``, from when, and who has used it.

    A write spreads it only if its source was already affected. Uses are
    successful audit events on the table from then on; copies of an event count once.
    """
    steps = lineage.select(F.col("source_table_full_name").alias("src"), F.col("target_table_full_name").alias("dst"), F.col("event_time").alias("at"))
    affected = earliest_arrivals(steps, table, since).toDF("table_full_name", "affected_at")
    events = audit.where("status_code = 200").select(_object_name().alias("table_full_name"), "event_id", "event_time", _email().alias("email"))
    # one row an event, then one a user, so that a table with most of the events is no burden
    per_event = (events.join(affected, "table_full_name").where("event_time >= affected_at")
                 .groupBy("table_full_name", "event_id").agg(F.min("email").alias("email")))
    per_user = per_event.groupBy("table_full_name", "email").agg(F.count(F.lit(1)).alias("uses"))
    uses = per_user.groupBy("table_full_name").agg(F.sum("uses").alias("uses"), F.sort_array(F.collect_set("email")).alias("users"))
    return affected.join(uses, "table_full_name", "left").select(
        "table_full_name", "affected_at", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"),
        F.coalesce("users", F.array().cast("array<string>")).alias("users"))
