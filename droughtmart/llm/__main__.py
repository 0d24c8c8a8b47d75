"""Command-line entry point for the corpus jobs."""

import sys

from droughtmart.cli import run_command
from droughtmart.llm.jobs import JOBS

if __name__ == "__main__":
    commands = {job.__name__: job for job in JOBS}
    sys.exit(
        run_command(
            "droughtmart.llm",
            "Prepare a text corpus for training language models.",
            commands,
        )
    )
