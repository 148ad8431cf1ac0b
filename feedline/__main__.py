"""Run one job from the command line.

    python -m feedline list
    python -m feedline run JOB --data-dir DIR [--master local[8]] [--show N] [--output DIR]
        [--conf key=value ...]
    python -m feedline report (--parquet PATH | --jdbc-url URL --jdbc-table NAME [--jdbc-option k=v ...])
        --export-root DIR [--sql name=SELECT ...] [--master ...] [--conf key=value ...]
    python -m feedline publish FILES (--topic-path DIR | --kafka SERVERS) --topic NAME
    python -m feedline ingest (--topic-path DIR | --kafka SERVERS) --topic NAME [--layout approvals|guests]
        (--parquet PATH | --jdbc-url URL --jdbc-table NAME [--jdbc-option k=v ...])
        --rejects PATH --checkpoint PATH [--start earliest|latest] [--every "10 seconds" [--wait SECONDS]]
        [--export-root DIR [--sql name=SELECT ...]]
    python -m feedline load FOLDER (--parquet PATH | --jdbc-url URL --jdbc-table NAME [--jdbc-option k=v ...])
        --rejects PATH --loaded PATH --checkpoint PATH

``--data-dir`` names the folder holding the input tables (``<name>.parquet``).
Jobs that write (ingest, exports) do so under ``spark.checkpoint.dir``.
``--output`` writes the job's result as Parquet; otherwise ``--show`` rows
are printed.

``report`` registers the stored table as view ``dataset``, runs each named
SQL text (the configured two reports when no ``--sql`` is given), prints
each result and exports it as ``result<N><yyyyMMdd_HHmmss>.csv`` under
``--export-root``.

``publish`` sends every record line of export files (a file, folder or pattern)
to a topic. ``ingest`` appends a topic's records to a lasting table and keeps the
rejected ones. It reads what the topic holds and stops, or with ``--every`` goes
on at that interval; started again with its checkpoint, it resumes where it was.
With ``--export-root``, reports over the updated table follow, as by ``report``.
``load`` appends the records of the export files that arrived in a folder since its
last run, and lists every file in the table ``--loaded``.
A topic is a Kafka topic or a folder of Parquet files with Kafka's columns.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedline import layouts
from feedline.jobs import JOBS
from feedline.operators.reports import CONFIGURED_REPORT_SQL
from feedline.plans.files import publish_lines
from feedline.plans.ingest import run_named_reports
from feedline.session import build_session
from feedline.sources.files import data_lines, read_export_files
from feedline.sources.tables import JdbcTable, ParquetTable, read_stored
from feedline.sources.topic import FileTopic, KafkaTopic
from feedline.streaming.file_loads import FileLoads, line_reject_table, loaded_table
from feedline.streaming.ingest import AVAILABLE_NOW, Ingest, reject_table

LAYOUTS = {
    "approvals": (layouts.APPROVALS, layouts.APPROVAL_SCHEMA),
    "guests": (layouts.GUESTS, layouts.GUEST_SCHEMA),
}


def _pairs(items: list[str]) -> dict[str, str]:
    return dict(item.split("=", 1) for item in items)


def _add_table(parser: argparse.ArgumentParser) -> None:
    table = parser.add_mutually_exclusive_group(required=True)
    table.add_argument("--parquet")
    table.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table")
    parser.add_argument("--jdbc-option", action="append", default=[])


def _add_topic(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--topic-path", help="folder of Parquet files with Kafka's columns")
    place.add_argument("--kafka", help="bootstrap servers")
    parser.add_argument("--topic", required=True, help="name of the topic")
    parser.add_argument("--kafka-option", action="append", default=[], help="reader option key=value")


def _table(args: argparse.Namespace, schema: StructType) -> ParquetTable | JdbcTable:
    if args.parquet:
        return ParquetTable(args.parquet, schema)
    return JdbcTable(args.jdbc_url, args.jdbc_table, _pairs(args.jdbc_option))


def _report(spark: SparkSession, table: DataFrame, args: argparse.Namespace) -> None:
    run_named_reports(spark, table, args.export_root, _pairs(args.sql) or CONFIGURED_REPORT_SQL)


def _topic(args: argparse.Namespace) -> FileTopic | KafkaTopic:
    if args.topic_path:
        return FileTopic(args.topic_path, args.topic)
    return KafkaTopic(args.kafka, args.topic, _pairs(args.kafka_option))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data-dir", required=True)
    run.add_argument("--master")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    rep = sub.add_parser("report", help="run named SQL reports over a stored table")
    _add_table(rep)
    rep.add_argument("--layout", choices=sorted(LAYOUTS), default="approvals")
    rep.add_argument("--export-root", required=True)
    pub = sub.add_parser("publish", help="send the lines of export files to a topic")
    pub.add_argument("files")
    _add_topic(pub)
    ing = sub.add_parser("ingest", help="append a topic's records to a lasting table")
    _add_topic(ing)
    _add_table(ing)
    ing.add_argument("--layout", choices=sorted(LAYOUTS), default="approvals")
    ing.add_argument("--rejects", required=True, help="folder of the table of rejected messages")
    ing.add_argument("--checkpoint", required=True, help="folder that keeps the progress")
    ing.add_argument("--start", choices=["earliest", "latest"], default="earliest")
    ing.add_argument("--every", default=AVAILABLE_NOW, help="interval between batches, such as '10 seconds'")
    ing.add_argument("--wait", type=float, help="stop after this many seconds")
    ing.add_argument("--export-root", help="then run the reports and export them here")
    for command in (rep, ing):
        command.add_argument("--sql", action="append", default=[], help="name=SQL text over view dataset")
    load = sub.add_parser("load", help="append the records of new export files to a lasting table")
    load.add_argument("folder")
    _add_table(load)
    load.add_argument("--rejects", required=True, help="folder of the table of rejected lines")
    load.add_argument("--loaded", required=True, help="folder of the table of loaded files")
    load.add_argument("--checkpoint", required=True, help="folder that remembers loaded files")
    for command in (rep, pub, ing, load):
        command.add_argument("--master")
        command.add_argument("--conf", action="append", default=[])
    args = parser.parse_args(argv)
    if getattr(args, "jdbc_url", None) and not args.jdbc_table:
        parser.error("--jdbc-url needs --jdbc-table")

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0

    conf = _pairs(args.conf)
    if args.command == "report":
        spark = build_session("feedline-report", args.master, conf)
        schema = LAYOUTS[args.layout][1]
        table = read_stored(spark, args.parquet, schema) if args.parquet else _table(args, schema).read(spark)
        _report(spark, table, args)
        return 0
    if args.command == "publish":
        spark = build_session("feedline-publish", args.master, conf)
        publish_lines(data_lines(read_export_files(spark, args.files)), _topic(args))
        return 0
    if args.command == "ingest":
        spark = build_session("feedline-ingest", args.master, conf)
        layout, schema = LAYOUTS[args.layout]
        table = _table(args, schema)
        job = Ingest(_topic(args), layout, table, reject_table(args.rejects), args.checkpoint, args.layout)
        job.run(spark, args.every, args.wait, args.start)
        if args.export_root:
            _report(spark, table.read(spark), args)
        return 0
    if args.command == "load":
        spark = build_session("feedline-load", args.master, conf)
        table, rejects = _table(args, layouts.APPROVAL_SCHEMA), line_reject_table(args.rejects)
        FileLoads(args.folder, table, rejects, loaded_table(args.loaded), args.checkpoint).run(spark)
        return 0

    spark = build_session(f"feedline-{args.job}", args.master, conf)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
