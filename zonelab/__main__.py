"""Run one job from the command line: ``python -m zonelab <job> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from zonelab.jobs import JOBS
from zonelab.settings import session_builder
from zonelab.sources.inputs import DataDirWithOutputs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="zonelab", description="Demand zoning on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_type = int if parameter.annotation in (int, int | None) else str
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(option, type=arg_type, default=parameter.default)
        if parameters[0].name == "data_dir":
            help_text = (
                "start from the tables and models in this output folder of earlier jobs"
            )
            subparser.add_argument("--published", metavar="FOLDER", help=help_text)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to print when not saving"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job_name, save_path, num_rows = (
        arguments.pop(name) for name in ("job", "save", "rows")
    )
    if published_dir := arguments.pop("published", None):
        arguments["data_dir"] = DataDirWithOutputs(arguments["data_dir"], published_dir)
    logging.basicConfig()
    logging.getLogger("zonelab").setLevel(logging.INFO)

    result = JOBS[job_name](
        session_builder(f"zonelab {job_name}").getOrCreate(), **arguments
    )
    if save_path is None:
        result.show(num_rows, truncate=60)
    else:
        result.write.parquet(save_path)


if __name__ == "__main__":
    main()
