"""Run one storepulse job from the command line.

    python -m storepulse <job> <source_dir> [--show N] [--master local[8]]

``job`` is a function name in ``storepulse.jobs`` (for example
``refresh_all_layers`` or ``daily_sales_by_region``). The result is shown,
and published tables land under the session's warehouse folder.
"""

from __future__ import annotations

import argparse
import inspect

from storepulse import jobs
from storepulse.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)
                  == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir", help="folder with hub_messages, device_readings and "
                                           "device_registry as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"storepulse-{args.job}", master=args.master)
    getattr(jobs, args.job)(spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
