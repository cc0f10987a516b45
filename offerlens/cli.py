"""Command-line interface with one subcommand per job. Each prints the first rows of its main result."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerlens.operators.missing import MISSING_VALUE_MODES, handle_missing
from offerlens.operators.propensity import CUTOFF_HOUR
from offerlens.operators.timelines import customer_history, offer_history
from offerlens.plans import (
    modelling,
    preparation,
    refinement,
    refresh,
    reporting,
    selection,
    targeting,
    updates,
)
from offerlens.plans.campaign import Campaign
from offerlens.queries.catalogue import QUERIES
from offerlens.segmentation.quality import SWEEP_COUNTS
from offerlens.segmentation.scaling import SCALERS
from offerlens.session import build_session
from offerlens.sources import delimited
from offerlens.sources.json_lines import Feed, stream_lines
from offerlens.sources.scratch import materialize, new_scratch_path
from offerlens.sources.tables import read_input, stream_input, write_table
from offerlens.streaming.activity import OfferActivity
from offerlens.streaming.attribution import OfferAttribution
from offerlens.streaming.drift import SegmentDrift
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.totals import CustomerTotals

_STREAM_JOBS = {
    "activity": lambda campaign, output_dir: OfferActivity(
        campaign.portfolio, output_dir
    ),
    "attribution": lambda campaign, output_dir: OfferAttribution(
        campaign.portfolio, output_dir
    ),
    "totals": lambda campaign, output_dir: CustomerTotals(
        campaign.profiles, output_dir
    ),
    "drift": lambda campaign, output_dir: SegmentDrift(
        campaign.portfolio, campaign.profiles, output_dir
    ),
}

_ARGUMENTS = {
    "input": {"help": "folder with the campaign's inputs"},
    "output": {"help": "folder for the job's tables"},
    "saved": {"help": "folder with the tables that `prepare` saved"},
    "model": {"help": "output folder of `segment` or `segment-saved`"},
    "person": {"help": "id of the person"},
    "delivery": {"help": "a name for this delivery, such as its date"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "job": {"choices": sorted(_STREAM_JOBS)},
    "--format": {
        "choices": ("tables", "lines", "json"),
        "default": "tables",
        "help": "typed Parquet tables, Parquet tables of lines, or JSON Lines files (default: %(default)s)",
    },
    "--seed": {"type": int, "default": 0},
    "--segments": {"type": int, "default": modelling.CAMPAIGN_SEGMENTS},
    "--counts": {
        "type": int,
        "nargs": "+",
        "default": SWEEP_COUNTS,
        "help": "the segment counts to fit",
    },
    "--shortlist": {
        "type": int,
        "nargs": "+",
        "default": selection.CANDIDATE_SEGMENT_COUNTS,
        "help": "the counts to choose from",
    },
    "--scaler": {"choices": SCALERS, "default": "standard"},
    "--pca": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "reduce to principal components",
    },
    "--features": {
        "nargs": "+",
        "metavar": "column",
        "help": "the customer columns to use (default: all)",
    },
    "--report": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "write the segment report",
    },
    "--missing": {"choices": MISSING_VALUE_MODES, "default": "impute"},
    "--cutoff": {
        "type": float,
        "default": CUTOFF_HOUR,
        "help": "hour that parts learning from scoring",
    },
    "--offer": {"help": "only the events of this offer"},
    "--instances": {
        "action": "store_true",
        "help": "list attributed offers instead of events",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--output": {"help": "folder in which to save the whole result"},
}
_FORMAT_OPTIONS = {"choices": ("lines", "json"), "default": "lines"}


def _lines(spark: SparkSession, args: argparse.Namespace) -> dict[Feed, DataFrame]:
    return (
        preparation.json_file_lines
        if args.format == "json"
        else preparation.delivered_lines
    )(spark, args.input)


def _load_campaign(spark: SparkSession, args: argparse.Namespace) -> Campaign:
    if args.format == "tables":
        return Campaign.load(spark, args.input)
    return preparation.Delivery.land(
        _lines(spark, args), args.output or new_scratch_path(spark, "feeds")
    ).campaign()


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and save the offer and customer tables from the three JSON Lines feeds."""
    return preparation.prepare_tables(_lines(spark, args), args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write profiles, funnels and financial metrics for the prepared tables."""
    return reporting.write_campaign_report(
        _load_campaign(spark, args), args.saved, args.output
    )


def segment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run segmentation end to end, from raw inputs to segments, a model and a segment report."""
    settings = modelling.Settings(
        args.segments, args.scaler, args.pca, args.seed, features=args.features
    )
    return modelling.segment_campaign(
        _load_campaign(spark, args), args.output, settings, args.missing, args.report
    )


def segment_saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster a prepared customer table into labelled segments and write their full profiles."""
    return modelling.segment_saved_customers(
        spark, args.saved, args.output, args.seed, args.segments
    )


def sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute inertia and silhouette scores over a range of segment counts to help choose one."""
    customers_df, imputer = _load_campaign(spark, args).modelling_input()
    return _run_elbow_sweep(handle_missing(customers_df, args.missing, imputer), args)


def sweep_saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute inertia and silhouette scores over a range of segment counts on a prepared customer table."""
    return _run_elbow_sweep(
        handle_missing(
            materialize(delimited.load_customers(spark, args.saved)), args.missing
        ),
        args,
    )


def _run_elbow_sweep(customers_df: DataFrame, args: argparse.Namespace) -> DataFrame:
    scores_df = modelling.sweep_segment_counts(
        customers_df, args.scaler, args.pca, args.features
    )
    return write_table(scores_df, args.output, "elbow_sweep").orderBy("k")


def choose(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model per segment count on a prepared customer table and select the best from a shortlist."""
    selection_args = (
        args.features,
        args.counts,
        args.shortlist,
        args.seed,
        args.report,
    )
    return selection.choose_segmentation(
        spark, args.saved, args.output, *selection_args
    )


def variants(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare six segmentations that vary the scaler, PCA and feature set."""
    customers_df = _load_campaign(spark, args).imputed_customers()
    return refinement.compare_variants(
        customers_df, args.output, args.segments, args.seed
    )


def assign(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assign prepared customers to segments using a saved model."""
    assigned_df = modelling.assign_customers(
        delimited.load_customers(spark, args.saved), args.model
    )
    return write_table(assigned_df, args.output, "assigned_customers")


def propensity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score offers sent after the cutoff by their probability of being viewed and then completed."""
    return targeting.score_propensity(
        _load_campaign(spark, args), args.output, args.cutoff
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit segments on events before the cutoff and evaluate their response to offers sent after it."""
    return targeting.backtest_segments(
        _load_campaign(spark, args), args.output, args.cutoff
    )


def plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Select each member's next offer and write the send lists and their expected results."""
    return targeting.plan_next_campaign(_load_campaign(spark, args), args.output)


def refresh_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the stored customer table and its segments from a delivery of all three feeds."""
    lines_by_feed = preparation.delivered_lines(spark, args.input)
    return refresh.refresh_customer_segments(
        Campaign.load(spark, args.input), lines_by_feed, args.output, args.delivery
    )


def merge_profiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge incoming profile lines into the stored member table."""
    lines_df = read_input(spark, args.input, "profile_lines")
    return updates.merge_profiles(
        Campaign.load(spark, args.input).profiles, lines_df, args.output, args.delivery
    )


def merge_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge incoming offers and new or late-arriving events into the stored offer table."""
    line_dfs = [
        read_input(spark, args.input, name)
        for name in ("portfolio_lines", "transcript_lines")
    ]
    return updates.merge_events(
        Campaign.load(spark, args.input), *line_dfs, args.output, args.delivery
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream raw event lines into an event table and a quarantine table, resuming from the last checkpoint."""
    if args.format == "json":
        source_df = stream_lines(spark, args.input, "transcript.json")
    else:
        source_df = stream_input(spark, args.input, "transcript_lines")
    job = EventIngest(spark, args.output)
    job.start(source_df, args.every).awaitTermination()
    return job.read()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from the event log, resuming from the last checkpoint."""
    job = _STREAM_JOBS[args.job](Campaign.load(spark, args.input), args.output)
    source_df = stream_input(spark, args.input, "transcript")
    job.start(source_df, args.every).awaitTermination()
    return job.read()


def history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List one customer's events or offer instances in chronological order."""
    campaign = _load_campaign(spark, args)
    if args.instances:
        history_df = offer_history(campaign.offers, args.person, args.offer)
    else:
        history_df = customer_history(campaign.events, args.person, args.offer)
    return (
        write_table(history_df, args.output, "history") if args.output else history_df
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    result_df = QUERIES[args.name](spark, args.input)
    return write_table(result_df, args.output, args.name) if args.output else result_df


_COMMANDS = {
    prepare: "input output --format",
    report: "input saved output --format",
    segment: "input output --format --segments --scaler --pca --features --missing --seed --report",
    segment_saved: "saved output --segments --seed",
    sweep: "input output --format --scaler --pca --features --missing",
    sweep_saved: "saved output --scaler --pca --features --missing",
    choose: "saved output --features --counts --shortlist --seed --report",
    variants: "input output --format --segments --seed",
    assign: "saved model output",
    propensity: "input output --format --cutoff",
    backtest: "input output --format --cutoff",
    plan: "input output --format",
    refresh_customers: "input output delivery",
    merge_profiles: "input output delivery",
    merge_events: "input output delivery",
    ingest: "input output --format --every",
    stream: "job input output --every",
    history: "input person --offer --instances --format --output",
    query: "name input --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="offerlens", description="Promotion analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        if handler is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name:28}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
            )
        for name in arg_names.split():
            overrides = (
                _FORMAT_OPTIONS
                if name == "--format" and handler in (prepare, ingest)
                else {}
            )
            subparser.add_argument(name, **_ARGUMENTS[name] | overrides)
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
    subparsers.choices["choose"].set_defaults(report=False)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    try:
        args.run(build_session(), args).show(args.show, truncate=40)
    except (ValueError, AnalysisException) as exc:
        parser.exit(1, f"offerlens: {exc}\n")
