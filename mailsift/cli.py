"""Command line: ``preprocess``, ``train``, ``predict`` (batch or stream) and ``classify`` (a whole export).

Run with ``python -m mailsift`` (Spark settings from ``PYSPARK_SUBMIT_ARGS`` or ``spark-defaults.conf``)::

    python -m mailsift preprocess --export s3://b/export --tree s3://b/tagged \\
        --untagged-out s3://b/parsed_untagged --tagged-out s3://b/parsed_tagged
    python -m mailsift train --parsed s3://b/parsed_tagged --model s3://b/model --model-type NaiveBayes
    python -m mailsift predict --requests s3://b/requests --model s3://b/model --out s3://b/responses
    python -m mailsift predict --requests s3://b/inbox --model s3://b/model --out s3://b/responses \\
        --stream --checkpoint s3://b/checkpoints/predict
    python -m mailsift classify --export s3://b/export --model s3://b/model --out s3://b/sorted

Settings come from the arguments (folder categories default to ``DEFAULT_CATEGORIES``);
Spark settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from mailsift.config import DEFAULT_CATEGORIES, DEFAULT_MODEL_TYPE, MODEL_TYPES

LINE_ENDS = {"lf": "\n", "cr": "\r", "crlf": "\r\n"}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailsift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    pre = sub.add_parser("preprocess", help="ingest a CSV export and a tree of message files")
    pre.add_argument("--export", required=True, help="folder of CSV export files")
    pre.add_argument("--tree", required=True, action="append", help="root of the tagged tree (repeatable)")
    pre.add_argument("--untagged-out", required=True)
    pre.add_argument("--tagged-out", required=True)
    pre.add_argument("--category", action="append", help="folder fragment, in priority order (repeatable)")

    pre.add_argument("--mode", default="compat", choices=["compat", "strict"],
                     help="first-match rules (compat) or standard mail rules (strict)")
    pre.add_argument("--export-eol", default="lf", choices=LINE_ENDS, help="line end of exported messages (compat)")
    pre.add_argument("--tree-eol", default="cr", choices=LINE_ENDS, help="line end of message files (compat)")

    train = sub.add_parser("train", help="split, fit, evaluate and store a model")
    train.add_argument("--parsed", required=True, help="parsed tagged table (Parquet)")
    train.add_argument("--model", required=True, help="where to store the model (replaced)")
    train.add_argument("--model-type", default=DEFAULT_MODEL_TYPE, choices=MODEL_TYPES)

    predict = sub.add_parser("predict", help="score requests with a stored model")
    predict.add_argument("--requests", required=True, help="Parquet request log, or a folder receiving one")
    predict.add_argument("--model", required=True)
    predict.add_argument("--out", required=True)
    predict.add_argument("--stream", action="store_true", help="score files as they arrive")
    predict.add_argument("--checkpoint", help="checkpoint folder (required with --stream)")
    predict.add_argument("--every", default=None, help="trigger interval with --stream, e.g. '1 minute'")

    classify = sub.add_parser("classify", help="put every message of a CSV export in a folder")
    classify.add_argument("--export", required=True, help="folder of CSV export files")
    classify.add_argument("--model", required=True)
    classify.add_argument("--out", required=True, help="scored table (Parquet, replaced)")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"mailsift-{args.command}").getOrCreate()
    if args.command == "preprocess":
        from mailsift.plans.ingest import preprocessing_run
        from mailsift.sources.file_tree import list_file_tree

        report = preprocessing_run(spark, args.export, list_file_tree(spark, args.tree),
                                   args.category or DEFAULT_CATEGORIES, args.untagged_out, args.tagged_out,
                                   LINE_ENDS[args.export_eol], LINE_ENDS[args.tree_eol], args.mode)
        report.show(truncate=False)
    elif args.command == "train":
        from mailsift.plans.training import train_and_evaluate

        result = train_and_evaluate(spark.read.parquet(args.parsed), args.model, args.model_type)
        confusion = result.confusion.persist()  # the metrics are computed from it
        confusion.orderBy("actual", "predicted").show(1000, truncate=False)
        result.metrics.show(truncate=False)
        confusion.unpersist()
    elif args.command == "classify":
        from mailsift.plans.scoring import classify_export
        from mailsift.sources.export_csv import read_export_csv

        classify_export(spark, read_export_csv(spark, args.export), args.model, args.out)
    elif args.command == "predict":
        if args.stream:
            if not args.checkpoint:
                raise SystemExit("--stream needs --checkpoint")
            from mailsift.streaming.predict import predict_request_stream

            schema = spark.read.parquet(args.requests).schema
            stream = spark.readStream.schema(schema).parquet(args.requests)
            trigger = {"processingTime": args.every} if args.every else None
            predict_request_stream(spark, stream, args.model, args.out, args.checkpoint, trigger).awaitTermination()
        else:
            from mailsift.plans.scoring import predict_requests_batch

            predict_requests_batch(spark, spark.read.parquet(args.requests), args.model, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
