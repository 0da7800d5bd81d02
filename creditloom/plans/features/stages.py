"""A resumable five-stage pipeline that builds the feature table from the raw tables.

Each stage writes to a directory named after it and validates its output.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.names import LABEL
from creditloom.operators import history
from creditloom.operators.checks import verify_no_missing_values, verify_table
from creditloom.operators.cleaning import CleaningModel
from creditloom.plans.inputs import PAYMENT_TABLES
from creditloom.runtime import run_concurrently
from creditloom.sources import files
from creditloom.sources.output import JobOutput
from creditloom.sources.tables import load_all, resolve_table_path

log = logging.getLogger(__name__)


def _run_cleaning_stage(
    name: str, output: JobOutput, applications: DataFrame
) -> DataFrame:
    cleaning_model = CleaningModel.fit(applications)
    cleaned = output.save(name, cleaning_model.apply(applications))
    run_concurrently(
        output.spark,
        lambda: verify_no_missing_values(cleaned, name),
        lambda: verify_table(cleaned, name, required=[LABEL]),
        lambda: output.report(cleaning=cleaning_model.report(output.spark)),
    )
    return cleaned


def _make_rollup_runner(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def run_rollup_stage(
        name: str, output: JobOutput, *history_tables: DataFrame
    ) -> DataFrame:
        features = output.save(name, operator(*history_tables))
        verify_table(features, name)
        return features

    return run_rollup_stage


def _run_assembly_stage(
    name: str, output: JobOutput, applications: DataFrame, *feature_tables: DataFrame
) -> DataFrame:
    assembled = output.save(
        name, history.assemble_features(applications, *feature_tables)
    )
    verify_table(assembled, name, required=[LABEL], expected_rows=applications.count())
    return assembled


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that reads raw tables or the outputs of upstream stages."""

    name: str
    work: Callable[..., DataFrame]
    raw_tables: tuple[str, ...] = ()
    earlier_stages: tuple[Stage, ...] = ()

    def run(self, data_dir: str, output: JobOutput) -> DataFrame:
        """Compute, save and validate the stage's output, and return it as read back from storage."""
        raw_inputs = load_all(output.spark, data_dir, self.raw_tables).values()
        return self.work(
            self.name,
            output,
            *raw_inputs,
            *(output.read(stage.name) for stage in self.earlier_stages),
        )

    def input_versions(self, data_dir: str, output: JobOutput) -> dict:
        """Return the raw table fingerprints and upstream run IDs used to detect input changes."""
        spark = output.spark
        fingerprints = {
            table: files.fingerprint(spark, resolve_table_path(spark, data_dir, table))
            for table in self.raw_tables
        }
        return fingerprints | {
            s.name: files.read_completion_marker(spark, output.path(s.name))["run"]
            for s in self.earlier_stages
        }


CLEANING = Stage("clean_applications", _run_cleaning_stage, ("application_train",))
BUREAU = Stage(
    "bureau_features", _make_rollup_runner(history.bureau_features), ("bureau",)
)
PREVIOUS = Stage(
    "previous_application_features",
    _make_rollup_runner(history.previous_application_features),
    ("previous_application",),
)
PAYMENTS = Stage(
    "payment_balance_features",
    _make_rollup_runner(history.payment_features),
    PAYMENT_TABLES,
)
ASSEMBLY = Stage(
    "assemble_training_features",
    _run_assembly_stage,
    earlier_stages=(CLEANING, BUREAU, PREVIOUS, PAYMENTS),
)
STAGES = (*ASSEMBLY.earlier_stages, ASSEMBLY)


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str, stop_after: Stage = ASSEMBLY
) -> dict[str, bool]:
    """Run the stages in order, and return whether each stage's saved output was reused.

    A stage's completion marker is written only after validation passes. The stage reruns if the marker
    is missing, for example after an interrupted write, or if its inputs have changed.
    """
    output, reused = JobOutput(spark, out_dir), {}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        stage_dir = output.path(stage.name)
        input_versions = stage.input_versions(data_dir, output)
        reused[stage.name] = (files.read_completion_marker(spark, stage_dir) or {}).get(
            "inputs"
        ) == input_versions
        if reused[stage.name]:
            log.info("Keeping finished stage %s", stage.name)
        else:
            stage.run(data_dir, output)
            files.write_completion_marker(
                spark, stage_dir, {"run": uuid.uuid4().hex, "inputs": input_versions}
            )
    return reused
