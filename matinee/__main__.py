"""Run a job with ``python -m matinee``, or pass this file to spark-submit."""

from matinee.cli import main

main()
