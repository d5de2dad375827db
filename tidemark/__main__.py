"""Run one job and write its result table: ``python -m tidemark <module>.<job> --data DIR --out DIR``.

``<module>`` is a module of ``tidemark.plans`` (for example ``words`` or
``word_events``) and ``<job>`` one of its ``(spark, data_dir)`` functions.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("job", help="<module>.<job>, e.g. words.batch_word_count")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder of the Parquet result table")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=None, help="shuffle partitions")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module_name}"), job_name)
    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    job(spark, args.data).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
