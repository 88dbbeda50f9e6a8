"""Command line: ``python -m tagsage`` (or ``spark-submit`` of this file's package).

    python -m tagsage list
    python -m tagsage run JOB DATA_DIR [--out FOLDER] [--format parquet|json] [--show N]
    python -m tagsage build --spec S --users U --posts P --votes V --out FOLDER [--accept-votes as_bonus]
    python -m tagsage search (--build FOLDER | --cells FOLDER) TAG [TAG ...] [--k 5] [--top-n 100]
    python -m tagsage load-cells FILES --out FOLDER
    python -m tagsage split DUMP --out FOLDER [--parts 1000]
    python -m tagsage sample DUMP --out FOLDER [--n 100000] [--seed 0]
    python -m tagsage profile DUMP

``run`` executes one job over a folder of input tables and either writes its
result to ``--out`` or shows its first rows. ``build`` writes a committed
index snapshot under ``--out`` and prints its folder; ``search`` answers one
skill list against such a snapshot folder. ``load-cells`` adds JSON cell lines to
the serving table under ``--out`` and prints the new snapshot's folder; ``search
--cells`` answers from it with one JSON document. The last three work on one dump, a
plain or gzip text file or a folder of parts: rewrite it as parts, draw a
sample, or show which attributes its rows have.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _job_functions() -> dict:
    from tagsage.plans import jobs
    from tagsage.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tagsage", description="Expert search over Q&A dumps with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here (a new folder)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    build = sub.add_parser("build", help="build an index snapshot from raw dumps")
    for name in ("spec", "users", "posts", "votes", "out"):
        build.add_argument(f"--{name}", required=True)
    build.add_argument("--accept-votes", default="as_downvote", choices=["as_downvote", "as_bonus"])
    build.add_argument("--line-format", choices=["text", "parquet"])
    find = sub.add_parser("search", help="answer one skill list against a build snapshot")
    index = find.add_mutually_exclusive_group(required=True)
    index.add_argument("--build", help="a committed build folder")
    index.add_argument("--cells", help="a snapshot folder of the serving table")
    find.add_argument("tags", nargs="+")
    find.add_argument("--k", type=int, default=5)
    find.add_argument("--top-n", type=int, default=100)
    load = sub.add_parser("load-cells", help="add JSON cell lines to a serving table")
    load.add_argument("files")
    split = sub.add_parser("split", help="rewrite a dump as plain-text parts")
    split.add_argument("--parts", type=int, default=1000)
    sample = sub.add_parser("sample", help="draw a trial sample of a dump's lines")
    sample.add_argument("--n", type=int, default=100_000)
    sample.add_argument("--seed", type=int, default=0)
    profile = sub.add_parser("profile", help="show which attributes a dump's rows have")
    for command in (split, sample, profile):
        command.add_argument("dump")
    for command in (load, split, sample):
        command.add_argument("--out", required=True, help="results go to a new folder in here")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_job_functions().items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0

    spark = SparkSession.builder.appName(f"tagsage-{args.command}").getOrCreate()
    if args.command == "run":
        jobs = _job_functions()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        df = jobs[args.job](spark, args.data_dir)
        if args.out:
            df.write.format(args.format).mode("errorifexists").save(args.out)
        else:
            df.show(args.show, truncate=80)
    elif args.command == "build":
        from tagsage.plans.index import build_expertise_index

        result = build_expertise_index(
            spark, args.out, args.spec, args.users, args.posts, args.votes,
            accept_votes=args.accept_votes, line_format=args.line_format,
        )
        print(result.root)
    elif args.command == "load-cells":
        from tagsage.plans.serving import load_cell_files

        print(load_cell_files(spark, args.out, args.files))
    elif args.command in ("split", "sample", "profile"):
        from tagsage.operators.parsing import dump_attribute_profile
        from tagsage.plans import datasets

        lines = spark.read.text(args.dump, lineSep="\n")
        if args.command == "split":
            folder, count = datasets.repartition_dump(spark, lines, args.out, args.parts)
            print(f"{folder}\t{count} lines")
        elif args.command == "sample":
            print(datasets.sample_dump(spark, lines, args.out, args.n, args.seed)[0])
        else:
            for row in dump_attribute_profile(lines, "dump").orderBy("attribute").toLocalIterator():
                print(f"{row['attribute']}\t{row['row_count']}\t{'required' if row['required'] else 'optional'}")
    elif args.cells:
        from tagsage.operators import cellsearch, search

        request = search.single_request(spark, args.tags)
        found = cellsearch.search_cells(request, spark.read.parquet(f"{args.cells}/cells"), args.k)
        print(cellsearch.cell_responses(found, request).first()["json"])
    else:
        from tagsage.operators import search
        from tagsage.plans.index import IndexBuild

        index = IndexBuild.committed(spark, args.build)
        found = search.search_one(spark, args.tags, index.read_ranks(spark), index.read_profiles(spark),
                                  args.k, args.top_n)
        found.orderBy("position").show(args.k, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
