"""Command line: list the jobs, or run one against a folder of tables.

    python -m parcelcast list
    python -m parcelcast run build_training_table --tables /data/housing --show 20
    python -m parcelcast run score_properties_for_months --tables /data/housing --output /data/scores
    python -m parcelcast run score_properties_for_month --tables /data/housing --param month=10
    python -m parcelcast stream score --landing /landing/sales --tables /data/housing \
        --model /models/final --output /tables/scored --checkpoint /checkpoints/scored

The session is created with Spark's usual settings (spark-submit, spark-defaults);
``spark.checkpoint.dir`` should name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from parcelcast.jobs import batch_jobs, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m parcelcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, e.g. month=10 or n=500 (repeatable)")
    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("job", choices=["ingest", "training", "score", "monitor"])
    stream.add_argument("--landing", required=True, help="folder where Parquet files land")
    stream.add_argument("--output", required=True, help="table the stream appends to")
    stream.add_argument("--checkpoint", required=True, help="folder keeping the stream's progress")
    stream.add_argument("--tables", help="folder holding properties.parquet (not for ingest)")
    stream.add_argument("--model", help="saved final model (score and monitor)")
    stream.add_argument("--quarantine", help="folder for rejected lines (ingest)")
    stream.add_argument("--continuous", action="store_true",
                        help="keep running instead of stopping when the landed files are done")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in batch_jobs():
            print(f"{name:36s} {describe(name)}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"parcelcast-{args.job}").getOrCreate()
    if args.command == "stream":
        return _stream(spark, args)
    result = batch_jobs()[args.job](spark, args.tables, **_params(args.param))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


def _value(text: str):
    """A parameter value: integer, number, comma-separated integers, or text."""
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    if "," in text:
        return tuple(int(x) for x in text.split(","))
    return text


def _params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs NAME=VALUE, got {item!r}")
        params[name] = _value(value)
    return params


def _stream(spark, args) -> int:
    from parcelcast.sources.models import load_model
    from parcelcast.sources.tables import properties
    from parcelcast.streaming import ingest, sales
    from parcelcast.streaming.sources import export_lines, sale_records

    once = not args.continuous
    props = None
    if args.job == "ingest":
        if not args.quarantine:
            raise SystemExit("--quarantine is required for ingest")
        queries = ingest.start_sale_line_ingest(export_lines(spark, args.landing), args.output,
                                                args.quarantine, args.checkpoint, once)
    else:
        if not args.tables:
            raise SystemExit("--tables is required")
        props = properties(spark, args.tables)
        if args.continuous:
            # Many micro-batches: lay the table out by parcel once instead of per batch.
            props = sales.keyed_properties(props)
        records = sale_records(spark, args.landing)
        if args.job == "training":
            queries = [sales.start_training_rows(records, props, args.output, args.checkpoint, once)]
        else:
            if not args.model:
                raise SystemExit("--model is required")
            start = sales.start_scoring if args.job == "score" else sales.start_error_monitor
            queries = [start(records, props, load_model(args.model), args.output,
                             args.checkpoint, once)]
    for q in queries:
        q.awaitTermination()
    if props is not None:
        props.unpersist()
    return 0


if __name__ == "__main__":
    sys.exit(main())
