"""Command line: ``python -m blockwatt --config FILE JOB [JOB ...]``."""

import argparse
import logging
from collections.abc import Sequence

from blockwatt.config import ConfigError, load_config
from blockwatt.jobs import JOBS
from blockwatt.session import start_session
from blockwatt.workspace import Workspace, spark_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named jobs sequentially with a shared configuration."""
    summaries = (
        f"  {name:20}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="blockwatt",
        description="Six-hour building energy forecasts on Apache Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--config", required=True, help="TOML file with paths and settings"
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help="see below"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("blockwatt")
    logger.setLevel(logging.INFO)
    try:
        config = load_config(args.config)
        spark = start_session(
            f"blockwatt {' '.join(args.jobs)}", spark_settings(config)
        )
        for name in args.jobs:
            result = JOBS[name](Workspace(spark, config))
            logger.info("%s finished", name)
            if result is not None and args.show:
                result.show(args.show, truncate=False)
    except (ConfigError, FileNotFoundError) as error:
        parser.exit(2, f"blockwatt: {error}\n")


if __name__ == "__main__":
    main()
