"""The whole governed pipeline, stage by stage, with a run log for restarts.

Stages run in order: setup, bronze, silver, gold, governance, quality,
observe. Each stage reads the tables the previous stages committed and
commits its own; a stage that raises leaves its tables at their previous
version (see :mod:`strongroom.sources.tables`) and every later stage is
skipped. Stage outcomes are appended to ``runs.stage_log``, so a stopped or
failed run can be resumed: finished stages are not redone.

Silver either blocks (any NULL in a required column or any failed check
raises) or quarantines (rejected rows go to ``quarantine.*`` with reasons and
the valid rows go on).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.operators import constraints, governance, marts, observe, quality
from strongroom.operators.conform import conform_accounts, conform_customers, conform_transactions
from strongroom.operators.catalog import grants_in_effect, tag_log
from strongroom.operators.ingest import arrival_bounds, land_arrivals, land_feed
from strongroom.schemas import AS_OF_DEFAULT, FEEDS, LINEAGE_EVENTS, SILVER
from strongroom.silver import broken_rules, publish, publish_split, write_checked
from strongroom.sources.feeds import check_feed_types, feed_path, read_feed
from strongroom.sources.tables import TableStore

# The bronze table each silver table is conformed from.
BRONZE_OF = {"customers": "bronze.customers_raw", "accounts": "bronze.accounts_raw",
             "transactions": "bronze.transactions_raw"}

LOGS_AND_CATALOG = ["audit_events", "lineage_events", "object_tags", "privilege_grants", "group_members", "catalog_columns"]

STAGES = ["setup", "bronze", "silver", "gold", "governance", "quality", "observe"]
SUCCEEDED, FAILED, SKIPPED = "SUCCEEDED", "FAILED", "SKIPPED"
RUNNING, ENDED = "RUNNING", "ENDED"
# Stage name of the records that open and close a run in the log.
RUN_MARKER = "_run"


class RunInProgress(RuntimeError):
    """Another run into the same store has started and not ended."""

_LOG = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("stage", T.StringType()),
                     T.StructField("status", T.StringType()), T.StructField("at", T.StringType()),
                     T.StructField("detail", T.StringType())])


class MedallionRun:
    """One run of the pipeline over a landing root, writing into ``store``."""

    def __init__(self, spark: SparkSession, landing_root: str, store: TableStore,
                 as_of: str = AS_OF_DEFAULT, quarantine: bool = False, catalog: str = "corebank"):
        self.spark, self.landing, self.store = spark, landing_root, store
        self.as_of, self.quarantine, self.catalog = as_of, quarantine, catalog
        self.run_id: str | None = None

    def _lineage(self, target: str, sources: list[str]) -> None:
        """Record that ``target`` was written from ``sources`` in this run.

        Rows follow the platform's lineage log layout, so the lineage reports
        run unchanged over the pipeline's own history.
        """
        at = datetime.now(timezone.utc).replace(tzinfo=None)
        self.store.append_records("system.lineage_events", [
            {"source_table_full_name": f"{self.catalog}.{src}", "source_type": "TABLE",
             "target_table_full_name": f"{self.catalog}.{target}", "target_type": "TABLE",
             "target_table_catalog": self.catalog, "event_time": at, "entity_run_id": self.run_id}
            for src in sources])

    def lineage_events(self) -> DataFrame:
        """Lineage edges recorded by runs into this store, in the lineage-log layout."""
        return self.store.read_records("system.lineage_events", LINEAGE_EVENTS)

    # -- stages ---------------------------------------------------------------
    def setup(self) -> None:
        """Check that every feed is present and readable with its declared types."""
        for name, schema in FEEDS.items():
            check_feed_types(self.spark, feed_path(self.landing, name), schema)

    def bronze(self) -> None:
        land_feed(self.spark, self.landing, "customers_raw", self.store)
        land_feed(self.spark, self.landing, "accounts_raw", self.store)
        feed = read_feed(self.spark, self.landing, "transactions_raw")
        land_arrivals(self.spark, feed, self.store, arrival_bounds(feed, "year")[-1])
        for name in LOGS_AND_CATALOG:
            land_feed(self.spark, self.landing, name, self.store)

    def silver(self) -> None:
        """Conform, check and write silver with one pass over each bronze table.

        Conformed rows are tagged with the rules they break and written once,
        split by validity. Blocking mode commits the valid part as silver only
        when the invalid part is empty, and otherwise raises with the counts;
        quarantine mode commits the valid part as silver and the invalid part
        as ``quarantine.<table>``.
        """
        s = self.store
        conformed = {
            "customers": (conform_customers(s.read("bronze.customers_raw"), self.as_of),
                          constraints.customer_violations(self.as_of)),
            "accounts": (conform_accounts(s.read("bronze.accounts_raw"), self.as_of),
                         constraints.account_violations()),
            "transactions": (conform_transactions(s.read("bronze.transactions_raw"), self.as_of),
                             constraints.transaction_violations()),
        }
        written, found = {}, {}
        for table, (df, violations) in conformed.items():
            written[table] = write_checked(s, table, df, violations)
            if not self.quarantine:
                found |= broken_rules(s, written[table])
        if found:
            raise constraints.SilverViolation(f"silver blocked by {found}")
        for table, rows in written.items():
            if self.quarantine:
                publish_split(s, rows)
            else:
                publish(s, f"silver.{table}", rows.valid, SILVER[table])
            self._lineage(f"silver.{table}", [BRONZE_OF[table]])

    def _landed(self, name: str) -> DataFrame:
        """A log or catalog table as landed, with the tags and grants set since."""
        landed = self.store.read(f"bronze.{name}")
        return {"object_tags": tag_log, "privilege_grants": grants_in_effect}.get(name, lambda _, rows: rows)(self.store, landed)

    def _silver(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        s = self.store
        return s.read("silver.customers"), s.read("silver.accounts"), s.read("silver.transactions")

    def gold(self) -> None:
        marts.replace_gold(self.store)
        every = ["silver.customers", "silver.accounts", "silver.transactions"]
        self._lineage("gold.customer_360", every)
        self._lineage("gold.monthly_transaction_summary", every[1:])
        self._lineage("gold.fraud_alerts", every)

    def governance(self) -> None:
        feed = self._landed
        current = governance.current_object_tags(feed("object_tags"))
        self.store.replace(current, "governance.current_tags")
        self.store.replace(governance.classify_columns(feed("catalog_columns"), current),
                           "governance.column_classification")
        self.store.replace(governance.effective_access(feed("privilege_grants"), feed("group_members"),
                                                       feed("catalog_columns")),
                           "governance.effective_access")
        self.store.replace(governance.caller_privileges(feed("group_members")),
                           "governance.caller_privileges")

    def quality_checks(self) -> DataFrame:
        c, a, t = self._silver()
        results = quality.dq_results(c, a, t, self.as_of)
        self.store.replace(results, "governance.dq_results")
        # every run's results are also kept, by run id, to trend quality over runs;
        # a resumed run that already appended its rows does not append them again
        history = "governance.dq_results_history"
        if self.store.last_mark(history) != self.run_id:
            latest = self.store.read("governance.dq_results")
            self.store.append(latest.withColumn("run_id", F.lit(self.run_id)), history, mark=self.run_id)
        self._lineage("governance.dq_results", ["silver.customers", "silver.accounts",
                                                "silver.transactions"])
        return quality.dq_report(self.store.read("governance.dq_results"))

    def observe(self) -> None:
        feed = self._landed
        s = self.store
        s.replace(observe.recent_audit_events(feed("audit_events"), prefix=self.catalog),
                  "reports.recent_audit_events")
        s.replace(observe.recent_lineage(feed("lineage_events"), self.catalog), "reports.recent_lineage")
        s.replace(governance.column_tag_report(s.read("governance.current_tags"), self.catalog),
                  "reports.column_tags")
        s.replace(governance.table_privilege_report(feed("privilege_grants"), feed("catalog_columns"),
                                                    self.catalog), "reports.table_privileges")

    # -- running --------------------------------------------------------------
    def run_stage(self, stage: str) -> None:
        """Run one stage alone on the stored tables.

        Its tables are replaced together at the end; if it fails, they all
        keep their contents. Tables of other stages are not touched.
        """
        self.run_id = self.run_id or uuid.uuid4().hex
        with self.store.together():
            self._stage_fn(stage)()

    def _stage_fn(self, stage: str):
        return {"setup": self.setup, "bronze": self.bronze, "silver": self.silver, "gold": self.gold,
                "governance": self.governance, "quality": self.quality_checks,
                "observe": self.observe}[stage]

    def _log(self, run_id: str, stage: str, status: str, detail: str | None = None,
             once: str | None = None) -> None:
        at = datetime.now(timezone.utc).isoformat()
        self.store.append_records("runs.stage_log", [
            {"run_id": run_id, "stage": stage, "status": status, "at": at, "detail": detail}], once)

    def stage_log(self) -> DataFrame:
        """Every stage outcome recorded in this store: run id, stage, status, time, detail."""
        return self.store.read_records("runs.stage_log", _LOG)

    def stage_timings(self) -> DataFrame:
        """Per run and stage: status, start, end and seconds, from the run log.

        A stage starts when the record before it in its run was written (the
        run's opening record for the first stage) and ends at its own record.
        The log is a few rows per run, so the window over a run is small.
        """
        log = self.stage_log().withColumn("at_ts", F.to_timestamp("at"))
        w = Window.partitionBy("run_id").orderBy("at_ts")
        timed = log.withColumn("started_at", F.lag("at_ts").over(w))
        return (timed.where(F.col("stage") != RUN_MARKER)
                .select("run_id", "stage", "status", "started_at", F.col("at_ts").alias("ended_at"),
                        ((F.unix_micros("at_ts") - F.unix_micros("started_at")) / F.lit(1e6))
                        .alias("seconds")))

    def _starts(self) -> dict[str, tuple[int, int]]:
        """Times each run was opened and closed."""
        rows = (self.stage_log().where(F.col("stage") == RUN_MARKER)
                .groupBy("run_id").agg(F.count_if(F.col("status") == RUNNING).alias("started"),
                                       F.count_if(F.col("status") == ENDED).alias("ended")).collect())
        return {r.run_id: (r.started, r.ended) for r in rows}

    def open_runs(self) -> set[str]:
        """Runs that started and have not ended (running, or stopped before the end)."""
        return {run for run, (started, ended) in self._starts().items() if started > ended}

    def _open(self, run_id: str) -> None:
        """Record the run's start, unless another run is open.

        The n-th start of a store is the one file of that number, so of two
        runs that start at the same time only one goes on.
        """
        starts = self._starts()
        running = {run for run, (started, ended) in starts.items() if started > ended}
        if running - {run_id}:
            raise RunInProgress(f"run {min(running - {run_id})} has not ended; resume it with its run_id")
        if run_id not in running:
            number = sum(started for started, _ in starts.values())
            try:
                self._log(run_id, RUN_MARKER, RUNNING, once=f"start-{number:08d}")
            except OSError as taken:
                raise RunInProgress("another run has just started") from taken

    def finished_stages(self, run_id: str) -> set[str]:
        rows = (self.stage_log()
                .where((F.col("run_id") == run_id) & (F.col("status") == SUCCEEDED))
                .select("stage").distinct().collect())
        return {r.stage for r in rows}

    def run(self, run_id: str | None = None, stop_after: str | None = None) -> list[tuple[str, str]]:
        """Run every stage not yet finished in ``run_id``; returns ``(stage, status)`` rows.

        ``stop_after`` ends the run after the named stage, as an operator stop
        would; the remaining stages are reported as SKIPPED and a later call
        with the same ``run_id`` resumes them.
        """
        run_id = run_id or uuid.uuid4().hex
        self.run_id = run_id
        self._open(run_id)
        done = self.finished_stages(run_id)
        statuses, blocked = [], False
        for stage in STAGES:
            if blocked:
                statuses.append((stage, SKIPPED))
                continue
            if stage in done:
                statuses.append((stage, SUCCEEDED))
            else:
                try:
                    self.run_stage(stage)
                except Exception as exc:  # a failing stage stops the run
                    self._log(run_id, stage, FAILED, str(exc))
                    statuses.append((stage, FAILED))
                    blocked = True
                    continue
                self._log(run_id, stage, SUCCEEDED)
                statuses.append((stage, SUCCEEDED))
            if stage == stop_after:
                blocked = True
        # a run ends when it completes or fails; a deliberate stop leaves it open to resume
        if all(st == SUCCEEDED for _, st in statuses) or any(st == FAILED for _, st in statuses):
            self._log(run_id, RUN_MARKER, ENDED)
        self.last_run_id = run_id
        return statuses


def status_frame(spark: SparkSession, statuses: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(statuses, "stage string, status string")
