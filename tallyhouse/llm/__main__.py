"""CLI entry point for the corpus jobs: ``python -m tallyhouse.llm JOB SOURCE [options]``."""

from functools import partial

from tallyhouse import cli

main = partial(cli.main, modules=["tallyhouse.llm.jobs"])

if __name__ == "__main__":
    main()
