"""The warehouse over one folder of extract tables.

:class:`Warehouse` loads each feed into its versioned state on first use (or
reuses the committed state) and builds the models on top, lazily.  Every
model reads staging states from their written snapshots, so each fact plan
starts from Parquet scans rather than from the whole load lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, REPORTING_DATE, Rules
from carepath.plans import capacity, dimensions, oncology, radiotherapy
from carepath.plans.feeds import (
    BOOKING, CT, ECAD, INTAKE, MACHINE, TREATMENT, FeedSpec, clean_clinic_rows, load_feed,
    load_referrals,
)
from carepath.sources.state import AppendOnlyTable, VersionedTable, warehouse_root
from carepath.sources.tables import CLINIC_TABLE, ICD_RANGES_TABLE, read_table


class Warehouse:
    """States, models and facts of one set of extract tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: dt.date = REPORTING_DATE,
        run_ts: dt.datetime | None = None,
        root: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.root = root or warehouse_root(spark, tables_dir)
        self.rules = rules

    # ------------------------------------------------------------- states
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def store(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/state/{name}")

    def _keyed(self, spec: FeedSpec) -> DataFrame:
        return load_feed(self.spark, spec, self.table(spec.table), self.store(spec.name)).state

    @cached_property
    def referral_state(self) -> DataFrame:
        return load_referrals(self.spark, self.table("referral_extract"), self.store("rt_referral"))

    @cached_property
    def booking_state(self) -> DataFrame:
        return self._keyed(BOOKING)

    @cached_property
    def ecad_state(self) -> DataFrame:
        return self._keyed(ECAD)

    @cached_property
    def ct_state(self) -> DataFrame:
        return self._keyed(CT)

    @cached_property
    def treatment_state(self) -> DataFrame:
        return self._keyed(TREATMENT)

    @cached_property
    def machine_state(self) -> DataFrame:
        return self._keyed(MACHINE)

    @cached_property
    def intake_state(self) -> DataFrame:
        return self._keyed(INTAKE)

    def clinic_history_table(self, suffix: str) -> DataFrame:
        """Append the not yet consumed clinic files ending in ``suffix``.

        Returns the whole history of that kind of file.  With no file of the
        kind at all, a workbook run is skipped and a CSV run fails.
        """
        return self.append_clinic_files(
            self.table(CLINIC_TABLE), suffix, AppendOnlyTable(self.spark, f"{self.root}/clinic_history/{suffix.strip('.')}")
        )

    def append_clinic_files(self, raw: DataFrame, suffix: str, history: AppendOnlyTable) -> DataFrame:
        """Append those files of ``raw`` that ``history`` doesn't hold yet, and return all it holds."""
        files = raw.filter(F.col("source_file").endswith(suffix))
        consumed = history.consumed_files()
        new = files if consumed is None else files.join(consumed, "source_file", "left_anti")
        if not new.isEmpty():
            rows = clean_clinic_rows(new, suffix, tag_source=suffix == ".xlsx")
            history.append(rows, self.run_ts.strftime("%Y%m%dT%H%M%S%f"), new)
        rows = history.read()
        if rows is None:
            if suffix == ".csv":
                raise FileNotFoundError("no clinic CSV export is present")
            return clean_clinic_rows(raw.limit(0), suffix, tag_source=True)
        return rows

    @cached_property
    def clinic_history(self) -> DataFrame:
        """Workbook rows of the clinic history, tagged by sheet."""
        return self.clinic_history_table(".xlsx")

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows set aside by a check and return a reader of them."""
        path = f"{self.root}/quarantine/{name}/run={self._stamp()}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _side(self, feeds, name: str, columns) -> DataFrame:
        out = None
        for feed in feeds:
            part = self.store(feed).read_side_table(name)
            if part is None:
                continue
            part = part.select(*columns)
            out = part if out is None else out.unionByName(part)
        return out

    def deletions(self) -> DataFrame:
        """Activities removed by the reconciliation of each ECAD or treatment report."""
        self.ecad_state, self.treatment_state
        out = self._side(["ecad", "treatment"], "_deletions",
                         ["feed", "extract_date", "activity_instance_id", "event_date"])
        if out is None:
            return self.spark.createDataFrame(
                [], "feed string, extract_date date, activity_instance_id string, event_date timestamp_ntz"
            )
        return out

    def audit(self) -> DataFrame:
        """Counts of every keyed load, per feed and report."""
        self.booking_state, self.ecad_state, self.treatment_state, self.machine_state
        cols = ["feed", "extract_date", "rows_read", "rows_kept", "rows_inserted", "rows_updated",
                "rows_deleted", "state_rows"]
        return self._side(["booking", "ecad", "treatment", "machine_appointment"], "_audit", cols)

    @cached_property
    def icd_ranges(self) -> DataFrame:
        return dimensions.included_ranges(self.table(ICD_RANGES_TABLE))

    # ------------------------------------------------------------ oncology
    @cached_property
    def oncology_referrals(self) -> DataFrame:
        return oncology.oncology_referrals(self.intake_state)

    @cached_property
    def oncology_first_clinic(self) -> DataFrame:
        return oncology.oncology_first_clinic(self.oncology_referrals, self.clinic_history)

    @cached_property
    def oncology_pathway_columns(self) -> DataFrame:
        return oncology.oncology_pathway_columns(self.oncology_first_clinic, self.as_of, self.rules)

    @cached_property
    def oncology_pathway(self) -> DataFrame:
        return oncology.oncology_pathway(self.oncology_first_clinic, self.as_of, self.run_ts, self.rules)

    @cached_property
    def oncology_events(self) -> DataFrame:
        return oncology.oncology_events(self.oncology_first_clinic)

    # -------------------------------------------------------- radiotherapy
    @cached_property
    def rt_referrals(self) -> DataFrame:
        return radiotherapy.rt_referrals(self.referral_state)

    @cached_property
    def rt_episodes(self) -> DataFrame:
        return radiotherapy.rt_episodes(self.rt_referrals)

    @cached_property
    def rt_booking_events(self) -> DataFrame:
        return radiotherapy.rt_booking_events(self.booking_state, dimensions.dim_rcr_category(self.spark))

    @cached_property
    def rt_ecad_events(self) -> DataFrame:
        return radiotherapy.rt_ecad_events(self.ecad_state)

    @cached_property
    def rt_ct_events(self) -> DataFrame:
        return radiotherapy.rt_ct_events(self.ct_state)

    @cached_property
    def rt_treatment_events(self) -> DataFrame:
        return radiotherapy.rt_treatment_events(self.treatment_state)

    @cached_property
    def episode_milestones(self) -> DataFrame:
        return radiotherapy.episode_milestones(
            self.rt_episodes, self.rt_ecad_events, self.rt_ct_events, self.rt_treatment_events, self.rules
        )

    @cached_property
    def rt_oncology_asof(self) -> DataFrame:
        return radiotherapy.rt_oncology_asof(self.rt_episodes, self.oncology_events)

    @cached_property
    def tumour_groups(self) -> DataFrame:
        return radiotherapy.tumour_group_lookup(self.rt_episodes, self.icd_ranges)

    @cached_property
    def episode_measures(self) -> DataFrame:
        base = radiotherapy.episode_base(
            self.rt_episodes, self.episode_milestones, self.rt_oncology_asof, self.icd_ranges
        )
        return radiotherapy.episode_measures(base, self.as_of, self.rules)

    @cached_property
    def pathway_pairs(self) -> DataFrame:
        paired = radiotherapy.pair_bookings(
            self.episode_measures, self.rt_booking_events, dimensions.dim_rcr_targets(self.spark)
        )
        return radiotherapy.booking_measures(paired, self.as_of, self.rules)

    @cached_property
    def rt_pathway(self) -> DataFrame:
        return radiotherapy.rt_pathway(self.pathway_pairs, self.run_ts)

    # ------------------------------------------------------------ capacity
    @cached_property
    def machine_appointments_typed(self) -> DataFrame:
        return capacity.machine_appointments_typed(self.machine_state)

    @cached_property
    def machine_capacity_window(self) -> DataFrame:
        return capacity.machine_capacity_window(self.machine_appointments_typed, self.rules)

    @cached_property
    def machine_capacity(self) -> DataFrame:
        return capacity.machine_capacity(
            self.machine_appointments_typed, self.machine_capacity_window, self.rules
        )

    # ------------------------------------------------------------- publish
    def _stamp(self) -> str:
        return f"{self.run_ts.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a fact and return a reader of the new copy.

        The copy is written to a folder of its own and then recorded as the
        current one, so readers of the previous copy aren't disturbed.
        """
        facts = VersionedTable(self.spark, f"{self.root}/facts/{name}")
        return self.view(name, facts.commit(df, self.run_ts.date()))

    def fact(self, name: str) -> DataFrame | None:
        """The current copy of a published fact, whichever run wrote it."""
        return VersionedTable(self.spark, f"{self.root}/facts/{name}").read()

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` under ``name`` for SQL in this session."""
        df.createOrReplaceTempView(name)
        return df

    STATES = (
        "referral_state", "booking_state", "ecad_state", "ct_state", "treatment_state",
        "machine_state", "intake_state", "clinic_history",
    )

    def load_all(self, parallel: int = 4) -> None:
        """Load every feed; the loads are independent, so their jobs run side by side."""
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda name: getattr(self, name), self.STATES))

    def refresh(self) -> DataFrame:
        """Load every feed, rebuild the models and publish the facts."""
        self.load_all()
        facts = {
            "fact_oncology_pathway": self.oncology_pathway,
            "fact_rt_pathway": self.rt_pathway,
            "fact_rt_machine_capacity": self.machine_capacity,
        }
        published = {name: self.publish(name, df) for name, df in facts.items()}
        onc = published["fact_oncology_pathway"]
        rt = published["fact_rt_pathway"]
        first = onc.select(*oncology.FIRST_CLINIC_COLUMNS)
        views = {
            "fact_predicted_rt_demand": oncology.predicted_rt_demand(first, self.as_of, self.rules),
            "fact_full_pathway": radiotherapy.full_pathway(rt),
        }
        for name, df in views.items():
            self.view(name, df)
        summary = None
        for name, df in {**published, **views}.items():
            part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            summary = part if summary is None else summary.unionByName(part)
        return summary
