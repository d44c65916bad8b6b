"""Command line: list the jobs, run one over a folder of tables, or score posts as they arrive.

    python -m repscope list
    python -m repscope run campaign_report --data /data/tables --show 20
    python -m repscope run score_campaigns --data /data/tables --out /shared/scored
    python -m repscope monitor --posts /landing/posts --out /shared/launch --id launch --lang en \\
        --keywords "new phone,newphone" --data /data/tables
    python -m repscope report --monitor /shared/launch

``run --out`` writes the job's result as Parquet; otherwise rows are shown.  ``monitor`` runs
until it is stopped, or with ``--once`` until it has scored the posts that are there.
Its word lists come from the table ``lexicon`` in ``--data``, or from text files with one
word per line.  ``report`` shows the reputation of each campaign that it has scored, and with
``--out`` writes one report over all of them.
"""

from __future__ import annotations

import argparse
import inspect
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.plans import campaigns, conversations, feed, lexicons, posts, rescoring, store
from repscope.session import build_session
from repscope.sources.lexicon import KINDS, read_word_list, resolve_lang
from repscope.sources.tables import read_table
from repscope.streaming.monitor import MonitorPaths, all_keywords, campaign_from_arguments, read_store, run_until_caught_up, start_monitor
from repscope.streaming.sources import read_post_stream

MODULES = (posts, campaigns, conversations, store, rescoring, lexicons, feed)
ALIASES = {"load_lexicon": campaigns.load_lexicon_job}


def jobs() -> dict:
    """Every job: public functions of the plan modules taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found.update(ALIASES)
    found.pop("load_lexicon_job", None)
    return dict(sorted(found.items()))


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track one campaign in the posts that arrive in a folder."""
    keywords = args.keywords
    if keywords is None and args.data:
        keywords = all_keywords(read_table(spark, args.data, "campaigns"))
    campaign = campaign_from_arguments(spark, args.lang, args.id, keywords)
    lang = campaign.select(resolve_lang(F.col("lang"))).first()[0]
    lists = [read_word_list(spark, path, lang, kind) for kind in KINDS if (path := getattr(args, kind))]
    lexicon = reduce(DataFrame.union, lists) if lists else read_table(spark, args.data, "lexicon")
    queries = start_monitor(read_post_stream(spark, args.posts), campaign, lexicon, MonitorPaths(args.out), args.once)
    if args.once:
        run_until_caught_up(queries)
    else:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="repscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    watch = sub.add_parser("monitor", help="score a campaign's posts as they arrive")
    watch.add_argument("--posts", required=True, help="folder where Parquet files of posts arrive")
    watch.add_argument("--out", required=True, help="shared folder for scores, previews and checkpoints")
    watch.add_argument("--id", default="all", help="the campaign's id")
    watch.add_argument("--lang", default="en")
    watch.add_argument("--keywords", help="comma-separated; an empty text tracks every post of the language (default: those of all campaigns in --data)")
    watch.add_argument("--data", help="folder holding lexicon.parquet and campaigns.parquet")
    for kind in KINDS:
        watch.add_argument(f"--{kind}", metavar="FILE", help=f"text file with {kind} words")
    watch.add_argument("--once", action="store_true", help="stop when all present posts are scored")
    report = sub.add_parser("report", help="show the reports of a monitored campaign")
    report.add_argument("--monitor", required=True, metavar="FOLDER", help="the --out folder of the monitor")
    report.add_argument("--out", metavar="FOLDER", help="also write one report over everything there, as a line of JSON")
    for command in (run, watch, report):
        command.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = ((inspect.getdoc(fn) or "").splitlines() or [""])[0]
            print(f"{name:28s} {summary}")
        return
    if args.command == "monitor":
        if not (args.data or any(getattr(args, kind) for kind in KINDS)):
            parser.error("monitor needs --data or a word-list file")
        monitor(build_session(args.master, f"repscope-monitor-{args.id}"), args)
        return
    if args.command == "report":
        rows = read_store(build_session(args.master, "repscope-report"), MonitorPaths(args.monitor))
        campaigns.report_of_rows(rows).show(truncate=False)
        if args.out:
            campaigns.report_of_all_rows(rows, args.out).show(truncate=False)
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m repscope list'")
    spark = build_session(args.master, f"repscope-{args.job}")
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
