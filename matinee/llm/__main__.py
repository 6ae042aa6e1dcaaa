"""Run a job with ``python -m matinee.llm JOB DATA_DIR``."""

from matinee import cli, llm
from matinee.llm import jobs

cli.main(package=llm, modules=[jobs])
