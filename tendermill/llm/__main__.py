"""CLI entry point: `python -m tendermill.llm JOB CORPUS_DIR ...`"""

from tendermill.cli import main
from tendermill.jobs import discover_jobs
from tendermill.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(queries)))
