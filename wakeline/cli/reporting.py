"""CLI commands for running benchmarks and reporting on their results and on storage usage."""

from argparse import REMAINDER, ArgumentParser, Namespace

from pyspark.sql import SparkSession

from wakeline.cli import analysis
from wakeline.cli.options import add_command, display
from wakeline.jobs.benchmark import Benchmark, run_benchmark
from wakeline.jobs.run_report import write_run_report
from wakeline.operators.finished_runs import parse_iterations
from wakeline.operators.run_timings import summarize_runs
from wakeline.operators.storage import compute_folder_sizes
from wakeline.sources.listing import list_tree
from wakeline.sources.partitioned import SAVE_MODES
from wakeline.sources.reports import write_json
from wakeline.sources.run_files import read_run_files


def benchmark(spark: SparkSession, options: Namespace) -> None:
    """Benchmark a count, show, stats, export or query command over several iterations and record the run."""
    parser = ArgumentParser(prog="wakeline benchmark")
    analysis.add_commands(
        parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    )
    target_options = parser.parse_args(options.request)
    input_paths = {
        "raw": options.raw_input,
        "processed": getattr(target_options, "input", None),
    }
    config = Benchmark(
        options.benchmark_name or target_options.command,
        ["wakeline", *options.request],
        {stage: path for stage, path in input_paths.items() if path},
        options.repeats,
        options.timeout_sec,
        options.dry_run,
    )
    print(
        f"run: {run_benchmark(spark, config, lambda: target_options.run(spark, target_options), options.runs_dir)}"
    )


def run_summaries(spark: SparkSession, options: Namespace) -> None:
    """Write a JSON summary of each run's recorded iterations, including unfinished runs."""
    iterations_df = parse_iterations(read_run_files(spark, options.runs_dir))
    write_json(summarize_runs(iterations_df), options.output, options.mode)


def run_report(spark: SparkSession, options: Namespace) -> None:
    """Aggregate finished runs into a new report with CSV, JSON and Markdown tables."""
    report = write_run_report(
        spark, options.runs_dir, options.output_root, options.latest_only
    )
    print(f"report: {report.folder}")
    display(report.groups, options.limit)


def size(spark: SparkSession, options: Namespace) -> None:
    """Show recursive directory, file and byte counts for a directory and each subdirectory."""
    display(
        compute_folder_sizes(list_tree(spark, options.path)).orderBy("path"),
        options.limit,
    )


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_command(subparsers, "benchmark", benchmark)
    parser.add_argument(
        "--runs-dir", default="runs", help="folder tree of runs (default: %(default)s)"
    )
    parser.add_argument(
        "--benchmark-name",
        help="the name under which reports pool runs (default: the command)",
    )
    parser.add_argument(
        "--raw-input", help="folder of the raw files, to note their size with the run"
    )
    parser.add_argument(
        "--repeats",
        type=int,
        default=Benchmark.repeats,
        help="iterations (default: %(default)s)",
    )
    parser.add_argument(
        "--timeout-sec",
        type=int,
        default=0,
        help="cancel an iteration after this long; 0 for never",
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="record the run without running the command",
    )
    parser.add_argument(
        "request", nargs=REMAINDER, help="the command to time, with its own options"
    )

    runs_help = "folder tree of runs, or a .parquet archive of their files (default: %(default)s)"

    parser = add_command(subparsers, "run-summaries", run_summaries)
    parser.add_argument("--runs-dir", default="runs", help=runs_help)
    parser.add_argument("--output", required=True, help="folder for the JSON parts")
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if the folder exists",
    )

    parser = add_command(subparsers, "run-report", run_report)
    parser.add_argument("--runs-dir", default="runs", help=runs_help)
    parser.add_argument(
        "--output-root",
        default="runs/reports",
        help="folder of reports (default: %(default)s)",
    )
    parser.add_argument(
        "--latest-only",
        action="store_true",
        help="only each campaign's newest run of each mode",
    )
    parser.add_argument(
        "--limit", type=int, default=100, help="groups to print (default: %(default)s)"
    )

    parser = add_command(subparsers, "size", size)
    parser.add_argument("path", help="the folder to measure")
    parser.add_argument(
        "--limit", type=int, default=100, help="folders to print (default: %(default)s)"
    )
