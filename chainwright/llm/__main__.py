"""CLI entry point for the corpus jobs: ``python -m chainwright.llm JOB DATA_DIR [options]``."""

from chainwright.cli import main
from chainwright.llm import queries
from chainwright.registry import get_module_jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
