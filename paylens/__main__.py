"""Run one report as a Spark application: ``python -m paylens JOB ROOT OUTPUT``.

``JOB`` is the name of a function in ``paylens.plans.jobs``, ``ROOT`` the folder
holding the tables, ``OUTPUT`` where the report is written as Parquet.
``--list`` prints the job names.

``python -m paylens cycle TOPIC STORE`` runs the scheduled cycle over a folder of
topic dump files (Parquet); run it again on the same store to take in new files.
With ``--index TARGET`` it also writes the changed documents to a search index
or folder; ``--index-format`` names the connector and ``--index-option KEY=VALUE`` sets it up.
"""

from __future__ import annotations

import argparse
import datetime as dt
import functools
import inspect

from pyspark.sql import SparkSession

from paylens.plans import cycles, jobs
from paylens.sources.store import Store
from paylens.sources.tables import write_documents
from paylens.sources.topic_io import read_topic_stream

FILES_PER_BATCH = 100


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="report to run")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the report to (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--index", help="cycle: also write changed documents here")
    parser.add_argument("--index-format", default="parquet", help="cycle: Spark format of the index")
    parser.add_argument("--index-option", action="append", default=[], metavar="KEY=VALUE", help="cycle: option of that format")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in ["cycle", *job_names()] or not args.root or not args.output:
        parser.error("give a known job, the input folder and an output folder")
    spark = SparkSession.builder.appName(f"paylens-{args.job}").getOrCreate()
    if args.job == "cycle":
        messages = read_topic_stream(spark, "parquet", FILES_PER_BATCH, path=args.root)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        options = dict(option.split("=", 1) for option in args.index_option)
        send = functools.partial(write_documents, target=args.index, fmt=args.index_format, **options) if args.index else None
        print(cycles.scheduled_cycle(spark, messages, Store(args.output), now, send))
        return
    getattr(jobs, args.job)(spark, args.root).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
