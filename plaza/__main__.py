"""Command line: ``python -m plaza <job> <tables_dir> [options]``.

Runs one job over the tables in ``tables_dir`` and writes its result to
``--out``, as Parquet, text lines or CSV, or shows the first rows. Parameters of
the job are given as ``--param name=value``. A stream runs until it is stopped
and keeps its records and checkpoint under ``--out``.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql.streaming import StreamingQuery

from plaza.jobs import CSV_LAYOUTS, FOLDER_JOBS, JOBS, STREAMS, TEXT_LAYOUTS
from plaza.session import build_session

LAYOUTS = {"text": TEXT_LAYOUTS, "csv": CSV_LAYOUTS}


def parameter(text: str) -> tuple[str, object]:
    """``name=value``; the value is a Python literal, or else plain text."""
    name, found, value = text.partition("=")
    if not found or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def run_streams(started: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until all streams end. When one fails, the others stop as well and its error is raised."""
    queries = started if isinstance(started, list) else [started]
    try:
        while not all([q.awaitTermination(5) for q in queries]):
            pass
    finally:
        for q in queries:
            q.stop()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="plaza")
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS]), metavar="job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here; the folder must not exist yet")
    parser.add_argument("--layout", choices=["parquet", *LAYOUTS],
                        help="how to write it (default: parquet; the text reports: text)")
    parser.add_argument("--param", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                        help="parameter of the job, such as k=5 or pairs=[(1,2)]; may be repeated")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    writes_folders = args.job in FOLDER_JOBS
    if writes_folders and (not args.out or args.layout == "parquet"):
        parser.error(f"{args.job} needs --out, and the layout text or csv")
    if args.layout in LAYOUTS and not writes_folders and (not args.out or args.job not in LAYOUTS[args.layout]):
        parser.error(f"layout {args.layout} needs --out and one of: {', '.join(sorted(LAYOUTS[args.layout]))}")
    if args.job in STREAMS and not args.out:
        parser.error("a stream needs --out")

    spark = build_session(app_name=f"plaza-{args.job}", master=args.master)
    if args.job in STREAMS:
        run_streams(STREAMS[args.job](spark, args.tables_dir, args.out, **dict(args.param)))
        return
    if writes_folders:
        JOBS[args.job](spark, args.tables_dir, out=args.out, layout=args.layout or "text", **dict(args.param))
        return
    result = JOBS[args.job](spark, args.tables_dir, **dict(args.param))
    if not args.out:
        result.show(args.rows, truncate=False)
    elif args.layout in (None, "parquet"):
        result.write.mode("errorifexists").parquet(args.out)
    else:
        LAYOUTS[args.layout][args.job](result, args.out)


if __name__ == "__main__":
    main()
