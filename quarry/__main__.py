"""Command line: run one job over a folder of input tables and show or save its result, or run
the file-based jobs over folders of files.

    python -m quarry list
    python -m quarry run category_totals /data/tables [--show 20] [--save out/ --format parquet]
    python -m quarry run lookup_exposure /data/tables --field email --value someone@example.test
    python -m quarry build-index /data/leaks /out/exposure
    python -m quarry shop-table /data/shop_files [--show 20]
    python -m quarry stream-words /incoming/books /out/word_batches /checkpoints/words [--once]
    python -m quarry stream-exposure "/incoming/leaks/*" /out/exposure /checkpoints/exposure [--once]

Every job reads the Parquet tables it needs from the given folder (``shop_lines``,
``book_texts``, ``dump_lines``, ``kv_base``, ``kv_incoming``, ``sample_units``,
``exposure_checks``), writes its own outputs under the session's ``spark.checkpoint.dir`` and
returns a DataFrame, which is shown or saved here.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from quarry.plans import JOBS, exposure, shop
from quarry.session import get_session
from quarry.streaming import exposure as exposure_stream
from quarry.streaming import wordcount as wordcount_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the input tables as Parquet")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--save", default=None, help="folder to write the result to")
    run.add_argument("--format", default="parquet", help="format of --save (parquet, csv, json)")
    run.add_argument("--field", default=None, help="for lookups: email or password")
    run.add_argument("--value", default=None, help="for lookups: the value to look up")
    index = sub.add_parser("build-index", help="email and password indexes from the leaked CSV files under a folder")
    index.add_argument("input", help="folder holding <dataset>/<file>.csv")
    index.add_argument("output")
    index.add_argument("--master", default=None)
    table = sub.add_parser("shop-table", help="category totals of the shop files under a folder, via catalog tables")
    table.add_argument("location")
    table.add_argument("--master", default=None)
    table.add_argument("--show", type=int, default=20)
    for name, text in (("stream-words", "per-second word counts of text files arriving in a folder"),
                       ("stream-exposure", "email and password indexes of leaked CSV files arriving in a folder")):
        stream = sub.add_parser(name, help=text)
        stream.add_argument("input", help="folder (or glob) that files arrive in")
        stream.add_argument("output")
        stream.add_argument("checkpoint")
        stream.add_argument("--master", default=None)
        stream.add_argument("--once", action="store_true", help="process the files present now, then stop")
        stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    if args.command == "build-index":
        spark = get_session("quarry-build-index", args.master)
        exposure.run_build_exposure_index_from_files(spark, args.input, args.output)
        return 0

    if args.command == "shop-table":
        spark = get_session("quarry-shop-table", args.master)
        suffix = uuid.uuid4().hex[:10]
        shop.run_category_totals_table(spark, args.location, f"shop_raw_{suffix}", f"category_totals_{suffix}").show(
            args.show, truncate=False
        )
        return 0

    if args.command in ("stream-words", "stream-exposure"):
        spark = get_session(f"quarry-{args.command}", args.master)
        if args.command == "stream-words":
            lines = wordcount_stream.stream_text_lines(spark, args.input, args.max_files)
            queries = [wordcount_stream.start_stream_word_count(lines, args.output, args.checkpoint, available_now=args.once)]
        else:
            records = exposure_stream.stream_account_records(spark, args.input, args.max_files)
            queries = exposure_stream.start_exposure_index_streams(records, args.output, args.checkpoint, available_now=args.once)
        for query in queries:
            query.awaitTermination()
        return 0

    spark = get_session(f"quarry-{args.job}", args.master)
    wanted = {"field": args.field, "value": args.value}
    result = JOBS[args.job](spark, args.data_dir, **{k: v for k, v in wanted.items() if v is not None})
    if args.save:
        result.write.mode("errorifexists").format(args.format).save(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
