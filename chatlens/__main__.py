"""Command line: run one job over a folder of input tables and write its result.

    python -m chatlens <job> <input-folder> <output-folder> [--csv]

``<job>`` is any function name of :mod:`chatlens.plans.jobs`, or
``feature_job`` for the flagship job with its cleaning report.
"""

from __future__ import annotations

import argparse
import json

from chatlens.plans import feature_job, jobs
from chatlens.session import local_session
from chatlens.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatlens")
    parser.add_argument("job")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    if args.job == "feature_job":
        print(json.dumps(feature_job.run(spark, args.input, args.output)))
        return
    result = getattr(jobs, args.job)(spark, args.input)
    if args.csv:
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
