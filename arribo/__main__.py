"""``python -m arribo <job> ...`` runs the command-line jobs."""

from arribo.plans.cli import main

main()
