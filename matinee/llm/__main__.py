"""Run a corpus job from the command line: ``python -m matinee.llm JOB SOURCE [options]``."""

from matinee.cli import main
from matinee.jobs import discover_jobs
from matinee.llm import jobs

main(jobs=discover_jobs(jobs))
