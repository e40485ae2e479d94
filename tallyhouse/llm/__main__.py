"""Run one corpus job: `python -m tallyhouse.llm JOB DATA_FOLDER OUTPUT_FOLDER`."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm.jobs import JOBS
from tallyhouse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Run one operator over a corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet or embeddings.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
