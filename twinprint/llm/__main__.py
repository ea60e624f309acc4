"""Score, filter, deduplicate, pack and archive a text corpus."""

import argparse
import sys
from collections.abc import Sequence

from twinprint import catalog, cli
from twinprint.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="python -m twinprint.llm", description=__doc__
    )
    cli.add_job_commands(parser.add_subparsers(required=True), catalog.jobs([jobs]))
    return cli.execute(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
