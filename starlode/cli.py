"""Run a review mining or rating prediction job from input files to output files."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starlode.functions.ratings import MeanMode
from starlode.jobs import prediction, related, reports, similarity
from starlode.session import build_session
from starlode.sources.readers import MalformedLineError

JOBS: dict[str, Callable] = {
    "product-ratings": reports.report_product_ratings,
    "brand-ratings": reports.report_brand_ratings,
    "frequent-sets": reports.report_frequent_sets,
    "jaccard-pairs": similarity.find_jaccard_pairs,
    "cosine-pairs": similarity.find_cosine_pairs,
    "related-products": related.find_related_products,
    "split-ratings": prediction.split_ratings,
    "predict-als": prediction.predict_with_factors,
    "predict-user-cf": prediction.predict_from_users,
    "predict-item-cf": prediction.predict_from_items,
    "predict-listed-item-cf": prediction.predict_from_listed_items,
    "predict-similar-item-cf": prediction.predict_from_similar_items,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="starlode", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line. Prediction jobs print their accuracy report."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("job")
    try:
        result = JOBS[name](spark or build_session(f"starlode {name}"), **arguments)
    except (FileExistsError, MalformedLineError) as error:
        raise SystemExit(f"starlode {name}: {error}") from error
    if isinstance(result, prediction.PredictionRun):
        print(result.accuracy)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type is MeanMode:
        choices = [mode.value for mode in MeanMode]
        default = default.value
        parser.add_argument(
            option, choices=choices, default=default, help=f"default: {default}"
        )
    else:
        arg_type = int if arg_type == int | None else arg_type
        parser.add_argument(
            option, type=arg_type, default=default, help=f"default: {default}"
        )
