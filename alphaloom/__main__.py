"""CLI entry point: ``python -m alphaloom DATA_DIR OUTPUT_DIR`` runs all stages; see ``--help`` for options."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from alphaloom.plans.config import load_config
from alphaloom.plans.run import Run
from alphaloom.plans.stages import STAGES, latest_run, run_stages
from alphaloom.session import start_session
from alphaloom.sources.storage import Location


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested pipeline stages."""
    parser = argparse.ArgumentParser(
        prog="alphaloom", description="From vendor tables to tested weekly forecasts."
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "output_dir", help="folder for raw series, snapshots, models and reports"
    )
    parser.add_argument(
        "--config",
        type=Path,
        help="JSON file with the settings that differ from the defaults",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue the latest run, with its settings",
    )
    stage_group = parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--through",
        choices=STAGES,
        default=list(STAGES)[-1],
        help="stop after this stage",
    )
    stage_group.add_argument(
        "--only", choices=STAGES, help="run this stage alone, on what is already stored"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("alphaloom").setLevel(logging.INFO)
    try:
        config = load_config(
            json.loads(args.config.read_text()) if args.config else None
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.config}: {error}")

    output = Location(start_session(), args.output_dir)
    run = latest_run(args.data_dir, output) if args.resume else None
    if run is None:
        run = Run(args.data_dir, output, config)
    elif args.config:
        run = replace(run, config=config)
    if args.only:
        STAGES[args.only](run)
    else:
        run_stages(run, args.through)


if __name__ == "__main__":
    main()
