"""``python -m adlens.jobs <job> ...`` runs a command-line job."""

from adlens.jobs.cli import main

main()
