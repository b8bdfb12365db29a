"""Dependency graph of a study's input and derived tables."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.names import stove_type
from hearthlog.operators import (
    deployments,
    events,
    forms,
    labels,
    missions,
    observed,
    panels,
    readings,
    reconcile,
    shuffles,
    usage,
)
from hearthlog.operators.form_layout import required_columns
from hearthlog.session import (
    READINGS_DEFAULTS,
    run_concurrently,
    apply_session_defaults,
)
from hearthlog.sources.delivery import Delivery, open_delivery
from hearthlog.sources.inputs import fingerprint, read_input, require_columns
from hearthlog.sources.scratch import stage
from hearthlog.sources.tables import Table

# Input dependencies of the stored tables that other jobs reuse when available.
READINGS_INPUTS = ("raw_readings",)
INDEX_INPUTS = ("missions", "raw_readings")
DEPLOYMENTS_INPUTS = ("form_records", "id_corrections")

_MISSION_COLUMNS = ["irc", "dot_id", "mission_name", "creator_username"]
_TAG_COLUMNS = ["irc", "hhid", "dot_id", "stove_type"]


class Study:
    """Input and derived tables of a data directory, each built once on first access.

    Tables at reading grain stay lazy. Much smaller tables are staged if several branches share them or they are joined
    to the readings. Assign to a property to override it with a previously stored table.

    If the data directory contains a `distinct_readings`, `block_index` or `build_deployments` table whose inputs are
    unchanged, it is read instead of recomputed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
    ):
        self.spark = apply_session_defaults(spark, READINGS_DEFAULTS)
        self.data_dir = data_dir
        self.config = config
        self._inputs: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table and validate its required columns."""
        if name not in self._inputs:
            self._inputs[name] = read_input(self.spark, self.data_dir, name)
        return self._inputs[name]

    def delivery(self, name: str) -> Delivery:
        """Open the export files awaiting ingestion: `logger_files` or `form_files`."""
        return open_delivery(self.spark, self.data_dir, name)

    def version(self, inputs: Sequence[str]) -> str:
        """Return a version tag that changes whenever any of `inputs` or the configuration changes."""
        uncached = [name for name in inputs if name not in self._fingerprints]
        digests = run_concurrently(
            self.spark,
            *(
                partial(fingerprint, self.spark, self.data_dir, name)
                for name in uncached
            ),
        )
        self._fingerprints.update(zip(uncached, digests))
        # Tables derived only from the raw readings do not depend on the configuration.
        config_digest = (
            [] if tuple(inputs) == READINGS_INPUTS else [self.config.digest()]
        )
        return "-".join(
            [*config_digest, *(self._fingerprints[name] for name in inputs)]
        )

    def _stored_or(
        self, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = Table(self.spark, f"{self.data_dir}/{name}")
        return (
            table.read()
            if table.exists() and table.is_at(self.version(inputs))
            else build()
        )

    def prepare(self, *names: str) -> "Study":
        """Build the named properties concurrently. They must not depend on each other."""
        run_concurrently(
            self.spark,
            *(partial(getattr, self, name) for name in names if name not in vars(self)),
        )
        return self

    # Logger data

    @cached_property
    def missions(self) -> DataFrame:
        """The study's missions, with normalized site and device id."""
        return missions.clean_catalog(self.table("missions"), self.config).select(
            "mission_id", *_MISSION_COLUMNS
        )

    @cached_property
    def lines(self) -> DataFrame:
        """All logger lines, with raw text and parsed columns."""
        return readings.parse_lines(self.table("raw_readings"))

    @cached_property
    def readings(self) -> DataFrame:
        """Temperature readings deduplicated by mission and timestamp."""
        return self._stored_or(
            "distinct_readings",
            READINGS_INPUTS,
            lambda: readings.deduplicate_readings(self.lines),
        )

    def readings_ahead(self, lookahead_seconds: int) -> DataFrame:
        """Return `readings` for lookahead operations, with a margin of `lookahead_seconds` unless read from storage."""
        return self._stored_or(
            "distinct_readings",
            READINGS_INPUTS,
            lambda: readings.deduplicate_readings(self.lines, margin=lookahead_seconds),
        )

    @cached_property
    def index(self) -> DataFrame:
        """The block index of the study's lines, joined with mission metadata."""
        return self._stored_or(
            "block_index",
            INDEX_INPUTS,
            lambda: stage(
                readings.build_block_index(self.table("raw_readings")).join(
                    self.missions, "mission_id"
                )
            ),
        )

    @cached_property
    def study_lines(self) -> DataFrame:
        """Parsed lines of the study's missions, joined with mission metadata."""
        return readings.join_block_index(self.lines, self.index).select(
            "mission_id", "line_no", *_MISSION_COLUMNS, "ts", "temp_c", "dot_date"
        )

    @cached_property
    def events(self) -> DataFrame:
        """The events tagged as cooking."""
        return events.filter_cooking_events(self.table("device_events"), self.config)

    @cached_property
    def covered_ranges(self) -> DataFrame:
        """Minute ranges covered by cooking events, per mission."""
        return stage(events.covered_ranges(self.events))

    # Form data

    @cached_property
    def form_versions(self) -> DataFrame:
        """Every exported version of every form record, with its site and export date."""
        records = require_columns(
            self.table("form_records"), required_columns(self.config), "form_records"
        )
        return forms.with_export_metadata(records, self.config).drop("file_stamp")

    @cached_property
    def step_records(self) -> DataFrame:
        """The latest version of each record, projected to the step columns."""
        return forms.get_latest_versions(
            forms.select_step_columns(self.form_versions, self.config)
        )

    @cached_property
    def steps(self) -> DataFrame:
        """The log of installs, downloads and stops."""
        return stage(forms.build_step_log(self.step_records, self.config))

    @cached_property
    def numbered_steps(self) -> DataFrame:
        """The step log with corrected device ids and assigned set numbers."""
        return deployments.assign_set_numbers(
            deployments.correct_ids(self.steps, self.table("id_corrections"))
        )

    @cached_property
    def deployments(self) -> DataFrame:
        """The time windows in which one device monitored one stove."""
        return self._stored_or(
            "build_deployments",
            DEPLOYMENTS_INPUTS,
            lambda: stage(deployments.summarize_deployments(self.numbered_steps)),
        )

    # Combined logger and form data

    @cached_property
    def recordings(self) -> DataFrame:
        """The missions that started on or after their site's first install."""
        self.prepare("index", "deployments")
        mission_starts = self.index.filter("block = last_block").selectExpr(
            "mission_id", "irc", "dot_id", "dot_date AS start_date"
        )
        return missions.filter_since_first_install(
            mission_starts, deployments.compute_site_totals(self.deployments)
        )

    def reconciled(self, strict: bool = False) -> DataFrame:
        """Reconcile deployments with recordings."""
        self.prepare("index", "deployments")
        return reconcile.reconcile(
            self.deployments, self.recordings, strict, self.config
        )

    @cached_property
    def matched_pairs(self) -> DataFrame:
        """Matched deployment-recording pairs for known households."""
        self.prepare("index", "deployments")
        return reconcile.matched_pairs(self.deployments, self.recordings, self.config)

    @cached_property
    def serving_missions(self) -> DataFrame:
        """The missions that monitored each household's gas or traditional stoves."""
        return reconcile.serving_missions(self.matched_pairs, self.config)

    @cached_property
    def household_usage(self) -> DataFrame:
        """Monitored days and cooking hours per household and stove type."""
        reconciled = self.reconciled(self.config.strict_usage_match)
        return usage.aggregate_by_household(
            reconciled, events.mission_totals(self.events), self.config
        )

    @cached_property
    def daily_cooking(self) -> DataFrame:
        """Cooking hours per household, stove type and observed local day."""
        daily_bounds = readings.get_daily_time_bounds(self.lines)
        household_missions, daily_bounds = run_concurrently(
            self.spark,
            lambda: stage(self.with_utc_offset(self.serving_missions)),
            partial(stage, daily_bounds),
        )
        return observed.daily_cooking(household_missions, daily_bounds, self.events)

    @cached_property
    def tagged_index(self) -> DataFrame:
        """The block index joined to deployments, with each block repeated per matching deployment."""
        self.prepare("index", "deployments")
        tagged = labels.tag(
            self.index.drop("mission_name", "creator_username"), self.deployments
        )
        return tagged.withColumn("stove_type", stove_type(F.col("stove"), self.config))

    @cached_property
    def marked_blocks(self) -> DataFrame:
        """One row per line with its count of overlapping cooking events, partitioned by mission and block."""
        return labels.mark_blocks(
            readings.repartition_by_block(self.lines), self.covered_ranges
        )

    @cached_property
    def lines_in_runs(self) -> DataFrame:
        """One row per line, with its label and `run_id`."""
        self.prepare("index", "covered_ranges")
        non_final_blocks = self.index.filter("block < last_block").select(
            *readings.BLOCK_KEY, "last_block"
        )
        run_offsets = labels.compute_run_offsets(
            self.marked_blocks.join(non_final_blocks, readings.BLOCK_KEY)
        )
        return labels.present(
            labels.assign_run_ids(self.marked_blocks, run_offsets), self.config
        )

    @cached_property
    def labelled_readings(self) -> DataFrame:
        """The study's lines with household, stove type, label and `run_id`."""
        tags, lines = run_concurrently(
            self.spark,
            partial(stage, self.tags(*_TAG_COLUMNS)),
            lambda: self.lines_in_runs,
        )
        return self.repeated(readings.join_block_index(lines, tags)).select(
            "irc",
            "hhid",
            "mission_id",
            "line_no",
            "dot_id",
            "stove_type",
            "ts",
            "temp_c",
            "event",
            "run_id",
        )

    def tags(self, *columns: str) -> DataFrame:
        """Select the block key and `columns` from the tagged index, for use in labelling lines."""
        self.prepare("index", "deployments", "covered_ranges")
        return self.tagged_index.select(*readings.BLOCK_KEY, *columns)

    def labelled_lines(
        self,
        tags: DataFrame,
        gathered: bool = False,
        numbered: bool = True,
        whole_minutes: bool = False,
    ) -> DataFrame:
        """Label the lines of each block in `tags` and add its columns. Run ids are omitted to avoid a sort.

        A global sort scans its input twice. Set `gathered` to shuffle the lines first so they are parsed only once.
        Large studies are always repartitioned: once tags and events are too large to broadcast, each join would need
        its own shuffle. `numbered` and `whole_minutes` control how much data is shuffled per line; see
        `readings.repartition_by_block`.
        """
        if gathered or shuffles.task_count(self.lines):
            blocks = readings.repartition_by_block(self.lines, numbered, whole_minutes)
            marked_blocks = labels.mark_blocks(blocks, self.covered_ranges)
            return labels.present(
                readings.join_block_index(marked_blocks, stage(tags)), self.config
            )
        tagged_lines = readings.join_block_index(
            self.table("raw_readings"), stage(tags)
        )
        return labels.present(
            labels.mark_cooking(
                readings.parse_lines(tagged_lines), self.covered_ranges
            ),
            self.config,
        )

    def panel_points(
        self,
        labelled: DataFrame | None = None,
        arranged: bool = False,
        numbered: bool = True,
    ) -> DataFrame:
        """Build the dashboard plot points, reusing stored `labelled` readings if provided.

        Set `arranged` to cluster the points by panel. If both `arranged` and `numbered` are false, `line_no` may be
        dropped to reduce the shuffle size.
        """
        if labelled is None:
            tags = self.tags(*_TAG_COLUMNS).filter("hhid IS NOT NULL")
            labelled = self.repeated(
                self.labelled_lines(
                    tags, gathered=arranged, numbered=numbered or arranged
                )
            )
        utc_offset = self.config.default_utc_offset_minutes
        if self.config.panels_use_site_clocks:
            labelled = self.with_utc_offset(labelled)
            utc_offset = F.col("utc_offset_minutes")
        return panels.build_plot_points(
            panels.cluster_by_panel(labelled) if arranged else labelled,
            utc_offset,
            self.config,
        )

    def repeated(self, labelled: DataFrame) -> DataFrame:
        """Explode labelled lines to one row per overlapping event if `config.repeat_overlaps` is set."""
        return (
            labels.explode_per_event(labelled)
            if self.config.repeat_overlaps
            else labelled
        )

    def with_utc_offset(self, df: DataFrame) -> DataFrame:
        """Add the site's `utc_offset_minutes` to each row of `df`."""
        return missions.with_utc_offset(df, self.table("site_clocks"), self.config)
