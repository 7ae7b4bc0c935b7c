"""Command-line runner: ``python -m featurelake <job> <root> [--out PATH] [options]``.

``root`` is a folder holding the feature tables as ``<name>.parquet`` or, for the jobs
on release folders, files under ``theme=<t>/type=<y>``. A job that stores its own output
does so under ``--out``; the result of any other job is written there as Parquet.
Without ``--out``, the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from featurelake.plans import addresses, audits, convert, exports, matching, release, roads
from featurelake.session import build_session

MODULES = (convert, addresses, audits, exports, matching, release, roads)
# Options that a job takes if it has a parameter of that name.
OPTIONS = {
    "types": {"nargs": "+", "help": "types to convert, such as place segment"},
    "force": {"action": "store_true", "default": None, "help": "also take files that are done"},
    "window": {"nargs": 4, "type": float, "metavar": ("XMIN", "YMIN", "XMAX", "YMAX")},
    "country": {"help": "country code of the addresses to keep"},
    "later": {"help": "folder of the later release's tables"},
    "category": {"help": "main category of the places to start from"},
    "reach": {"type": float, "help": "greatest distance of a match in degrees"},
}


def jobs() -> dict:
    """Every public job taking ``(spark, root, ...)`` in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="featurelake", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    for name, option in OPTIONS.items():
        parser.add_argument(f"--{name}", **option)
    args = parser.parse_args(argv)
    job = available[args.job]
    takes = inspect.signature(job).parameters
    given = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - takes.keys():
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")
    if args.out and "out" in takes:
        given["out"] = args.out
    result = job(build_session(args.master), args.root, **given)
    if args.out and "out" not in takes:
        result.write.mode("overwrite").parquet(args.out)
    elif not args.out:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
