"""Run one job from the command line.

    python -m tyrelens <module.job> <data_dir> [<output_folder>]

``module.job`` names a job in ``tyrelens.plans`` (for example
``accuracy.weekly_accuracy``). With an output folder the result is written
there as Parquet; without one, the first rows are printed.
"""

from __future__ import annotations

import importlib
import sys

from tyrelens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3):
        print(__doc__)
        return 2
    module_name, _, job_name = argv[0].partition(".")
    job = getattr(importlib.import_module(f"tyrelens.plans.{module_name}"), job_name)
    spark = build_session()
    result = job(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
