"""CLI entry point for the corpus jobs: ``python -m hiretrace.llm JOB DATA_DIR [options]``."""

from hiretrace.cli import discover_jobs, main
from hiretrace.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
