"""Command-line entry point for the corpus jobs."""

from strataframe.cli import main
from strataframe.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
