"""Run job specs from the command line or through spark-submit.

    spark-submit --py-files sluice.zip sluice/__main__.py job.json [more.json ...]
    python -m sluice job.json

Each spec is checked before anything is read, then run; one JSON line per
job reports the route, save mode and rows written (secrets redacted). The
session is whatever the launcher configures: master, executors, checkpoint
folder and Spark settings come from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description="Run sluice job specs.")
    parser.add_argument("specs", nargs="+", help="job spec files (JSON arrays of endpoints)")
    parser.add_argument("--check-only", action="store_true", help="check the specs, read nothing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from sluice.plans.job import plan_job, run_job
    from sluice.plans.spec import SpecError, redact

    spark = SparkSession.builder.appName("sluice").getOrCreate()
    failed = 0
    for path in args.specs:
        try:
            if args.check_only:
                source, target, mode = plan_job(spark, path)
                out = {"spec": path, "status": "ok", "save_mode": mode, "target": redact(target)}
            else:
                r = run_job(spark, path)
                out = {
                    "spec": path,
                    "status": "done",
                    "source_type": r.source_type,
                    "target_type": r.target_type,
                    "save_mode": r.save_mode,
                    "rows_written": r.rows_written,
                }
        except (SpecError, FileExistsError, FileNotFoundError) as exc:
            failed += 1
            out = {"spec": path, "status": "rejected", "reason": str(exc)}
        print(json.dumps(out, default=str))
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
