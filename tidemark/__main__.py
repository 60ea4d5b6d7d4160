"""Run one job from the command line and write its result as Parquet.

    python -m tidemark conditional_upsert /data/consumers --output /data/out/state \\
        --param start="2024-07-01 00:00:00" --param end="2024-07-02 00:00:00"

The session comes from the usual Spark configuration (spark-submit or environment);
the job's parameters are passed as ``--param name=value``.
"""

from __future__ import annotations

import argparse
import sys
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from tidemark.plans import attempts, consumers, history, loads, monitoring, privacy, quality, reactivation, schedule, stages
from tidemark.streaming import jobs as streaming
from tidemark.streaming import waits

MODULES = (loads, quality, monitoring, schedule, history, consumers, stages, streaming, waits, attempts, privacy, reactivation)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"Unknown job {name!r}")


def typed(job, name: str, text: str):
    """A parameter's text as the number that the job declares, or as it is."""
    hint = get_type_hints(job).get(name, str)
    declared = get_args(hint) or (hint,)
    return next((kind(text) for kind in (int, float) if kind in declared), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, for example conditional_upsert or quality_gate")
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet; print it when omitted")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = find_job(args.job)
    params = {name: typed(job, name, text) for name, text in params.items()}
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = job(spark, args.folder, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
