"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from creditloom.plans.analysis import jobs as analysis
from creditloom.plans.decisions import jobs as decisions
from creditloom.plans.evaluation import jobs as evaluation
from creditloom.plans.explanation import jobs as explanation
from creditloom.plans.features import jobs as features
from creditloom.plans.ingestion import jobs as ingestion
from creditloom.plans.preparation import jobs as preparation
from creditloom.plans.profiling import jobs as profiling
from creditloom.plans.training import jobs as training
from creditloom.plans.workflows import jobs as workflows
from creditloom.streaming import jobs as streaming

AREAS = (
    ingestion,
    profiling,
    features,
    analysis,
    preparation,
    training,
    evaluation,
    explanation,
    decisions,
    streaming,
    workflows,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*AREAS)
