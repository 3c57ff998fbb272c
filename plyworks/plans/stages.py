"""Checkpoint multi-stage jobs so that an interrupted run can resume without repeating completed stages."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from plyworks.sources.files import list_folder, read_marker, write_marker

log = logging.getLogger(__name__)


class Stages:
    """Track the completed stages of one run using marker files in its output directory.

    The directory is bound to the `settings` it was first used with, so a restart can never mix outputs
    produced with different settings.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self._spark, self.folder = spark, folder
        saved_settings = self.once("settings", lambda: settings)
        if saved_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{folder} holds a run with the settings {saved_settings}; use a new folder for {settings}"
            )

    @classmethod
    def of_run(
        cls, spark: SparkSession, folder: str, last_stage: str, **settings: object
    ) -> "Stages":
        """Resume or start a run in a directory shared by successive runs. The latest run is resumed if it
        has the same settings and did not complete `last_stage`; otherwise a new run starts.
        """
        run_number = max(
            map(int, list_folder(spark, f"{folder}/_runs", "[0-9]+")), default=0
        )
        markers_dir = f"{folder}/_runs/{run_number}/_stages"
        settings_marker = read_marker(spark, f"{markers_dir}/settings")
        final_marker = read_marker(spark, f"{markers_dir}/{last_stage}")
        can_resume = (
            settings_marker == json.loads(json.dumps({"report": settings}))
            and not final_marker
        )
        return cls(
            spark,
            f"{folder}/_runs/{run_number if can_resume else run_number + 1}",
            **settings,
        )

    def report(self, name: str) -> Any:
        """Return a stage's recorded result, or None if it has not completed."""
        marker = read_marker(self._spark, f"{self.folder}/_stages/{name}")
        return marker and marker["report"]

    def finish(self, name: str, result: Any) -> None:
        """Mark a stage as complete and record its result, which can be any non-null JSON value."""
        write_marker(self._spark, f"{self.folder}/_stages/{name}", {"report": result})

    def once(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        """Run a stage unless it has already completed, and return its recorded result in either case."""
        if self.report(name) is None:
            self.finish(name, stage_fn())
        else:
            log.info("stage %s had already finished", name)
        return self.report(name)
