"""CLI entry point for corpus jobs: ``python -m creditloom.llm JOB DATA_DIR``."""

from creditloom.catalog import discover_jobs
from creditloom.cli import main
from creditloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), program="creditloom.llm")
