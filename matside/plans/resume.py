"""A resumable build that publishes each season separately."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matside.operators.assemble import PAGE_ORDER
from matside.operators.prepare import filter_season
from matside.plans.build import Coverage, materialize_page_rows
from matside.schemas import MATCH_SCHEMA
from matside.session import run_together
from matside.sources import files
from matside.sources.csv_export import read_export, write_full_csv
from matside.sources.tables import (
    empty_df,
    single_row_df,
    read_with_schema,
    write_table,
)


class SeasonalBuild:
    """The state of one build under ``output``.

    Each step writes to its own folder and then adds a commit record to ``output/finished`` with the
    folder and run number. Only committed folders are published, so partial output is never read. The
    match rows are staged first, so all seasons come from the same pages and a restart skips parsing.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def run(
        self, pages: DataFrame, coverage: Coverage, stop_after: int | None = None
    ) -> None:
        """Run the pending steps: each season, up to ``stop_after`` if given, then the full dataset if all are done."""
        if self._finished("full"):
            return
        run = files.count_entries(self.spark, f"{self.output}/runs", "*.json") + 1
        run_metadata = {"application": self.spark.sparkContext.applicationId}
        files.write_json_record(
            self.spark, f"{self.output}/runs/{run}.json", run_metadata
        )

        if not self._finished("matches"):
            folder = self.new_folder("matches")
            staged = write_table(
                coverage.matches(materialize_page_rows(pages)),
                f"{self.output}/{folder}",
                ["season"],
            )
            self._record(
                "matches", folder=folder, run=run, schema=staged.schema.jsonValue()
            )
        matches = self.staged_matches()

        seasons = range(coverage.first_season, coverage.last_season + 1)
        target_seasons = [
            season for season in seasons if stop_after is None or season <= stop_after
        ]
        steps = (
            partial(
                self._publish, f"season-{season}", filter_season(matches, season), run
            )
            for season in target_seasons
        )
        run_together(self.spark, *steps)
        if len(target_seasons) == len(seasons):
            self._publish("full", matches, run)

    def staged_matches(self) -> DataFrame:
        """Read the staged match rows that this build publishes."""
        record = self._finished("matches")
        return read_with_schema(
            self.spark,
            f"{self.output}/{record['folder']}",
            StructType.fromJson(record["schema"]),
        )

    def new_folder(self, step: str) -> str:
        """Return a unique folder path, relative to ``output``, for one attempt at a step."""
        return f"{step}/attempt-{uuid.uuid4().hex}"

    def published(self, *steps: str) -> DataFrame:
        """Read the committed output of the given steps. A step is ``full`` or a season, such as ``season-2024``."""
        folders = [
            f"{self.output}/{record['folder']}"
            for step in steps
            if (record := self._finished(step))
        ]
        return (
            read_export(self.spark, *folders)
            if folders
            else empty_df(self.spark, MATCH_SCHEMA)
        )

    def progress(self, first_season: int, last_season: int) -> DataFrame:
        """Return each season's published counts and the run that committed it, which is null for pending seasons."""
        steps = {
            season: f"season-{season}"
            for season in range(first_season, last_season + 1)
        }
        runs = [(self._finished(step) or {}).get("run") for step in steps.values()]
        run_by_season = F.map_from_arrays(
            F.lit(list(steps)), F.lit(runs).cast("array<int>")
        )
        season_status = single_row_df(self.spark).select(
            F.explode(run_by_season).alias("season", "finished_in_run")
        )
        counts = (
            self.published(*steps.values())
            .groupBy("season")
            .agg(
                F.count("*").alias("match_rows"),
                F.count_distinct("wrestler_school").alias("schools"),
                F.count_distinct("wrestler_id").alias("wrestlers"),
            )
        )
        report = season_status.join(counts, "season", "left").fillna(0, counts.columns)
        return report.select(*counts.columns, "finished_in_run")

    def _publish(self, step: str, rows: DataFrame, run: int) -> None:
        if not self._finished(step):
            folder = self.new_folder(step)
            write_full_csv(rows, f"{self.output}/{folder}", PAGE_ORDER)
            self._record(step, folder=folder, run=run)

    def _record(self, step: str, **record: object) -> None:
        files.write_json_record(
            self.spark, f"{self.output}/finished/{step}.json", record
        )

    def _finished(self, step: str) -> dict | None:
        path = f"{self.output}/finished/{step}.json"
        return (
            files.read_json_record(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
