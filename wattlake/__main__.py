"""Command line: ``python -m wattlake <job> <data_dir> [output_dir]``.

Runs one job over an upload store and writes its result as Parquet to
``output_dir`` (or shows the first rows). ``python -m wattlake list`` names the jobs.
"""

from __future__ import annotations

import inspect
import sys

from wattlake.plans import batch, models, rebuild
from wattlake.session import build_session


def jobs() -> dict:
    found = {}
    for module in (batch, models, rebuild):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] == "list":
        print("\n".join(sorted(available)))
        return 0
    if len(argv) < 2 or argv[0] not in available:
        print(__doc__)
        return 2
    spark = build_session("wattlake")
    df = available[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
