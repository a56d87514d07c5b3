"""Command line for scheduled runs; the exit status is 0 on success and 1 on failure.

    python -m ledgerflow.cli load ROOT OUT        full batch load of the raw tables under ROOT
    python -m ledgerflow.cli checkpoint ROOT      the four rule suites; fails when any rule fails
"""

from __future__ import annotations

import sys

from ledgerflow.plans import jobs
from ledgerflow.plans.load import LoadError
from ledgerflow.session import local_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in ("load", "checkpoint"):
        print(__doc__, file=sys.stderr)
        return 2
    spark = local_session()
    if argv[0] == "load":
        if len(argv) < 3:
            print(__doc__, file=sys.stderr)
            return 2
        try:
            jobs.load_all_job(spark, argv[1], argv[2]).show(truncate=False)
        except LoadError as exc:
            print(f"load failed: {exc}", file=sys.stderr)
            return 1
        return 0
    summary = jobs.run_checkpoint_job(spark, argv[1])
    rows = summary.collect()
    spark.createDataFrame(rows, summary.schema).show(truncate=False)
    return 0 if any(r["suite"] == "all" and r["success"] for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
