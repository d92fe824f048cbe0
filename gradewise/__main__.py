"""Command line: train, validate and score grade classifiers.

    python -m gradewise train    --data s3a://bucket/train.csv --model s3a://bucket/models/m1
    python -m gradewise validate --model s3a://bucket/models/m1 --data s3a://bucket/validation.csv
    python -m gradewise score    --model s3a://bucket/models/m1 --data new.csv --output scored/

(on a cluster, ``spark-submit --py-files gradewise.zip gradewise/__main__.py ...``).  Delimited inputs are read with a header
row and ``;`` as separator unless told otherwise; ``--format parquet`` reads
Parquet.  Object-store credentials can be given with ``--access-key``,
``--secret-key`` and ``--endpoint``; they hold for data and model.  Training
without ``--key`` keeps the random split in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys
import tempfile

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators.metrics import evaluate
from gradewise.operators.model import load_model, predict
from gradewise.operators.prepare import normalize_headers
from gradewise.plans import jobs
from gradewise.sources.delimited import read_samples, use_storage


def _read(spark: SparkSession, args) -> DataFrame:
    if args.format == "parquet":
        return spark.read.parquet(args.data)
    return normalize_headers(read_samples(spark, args.data, sep=args.sep))


def _prepare(spark: SparkSession, args) -> None:
    """Apply storage credentials to the whole run, and give a local run a checkpoint folder."""
    given = {"access_key": args.access_key, "secret_key": args.secret_key, "endpoint": args.endpoint}
    use_storage(spark, {k: v for k, v in given.items() if v})
    known = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not known and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gradewise-"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gradewise", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["train", "validate", "score"])
    parser.add_argument("--data", required=True, help="input file, folder or URI")
    parser.add_argument("--model", required=True, help="model folder or URI")
    parser.add_argument("--label", default="quality")
    parser.add_argument("--key", help="row key for a repeatable 70/30 split (train)")
    parser.add_argument("--exclude", nargs="*", default=[], help="columns that are not features")
    parser.add_argument("--output", help="folder for scored rows (score); without it every row is printed as JSON")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing model folder")
    parser.add_argument("--compat", action="store_true", help="fill the label too, before splitting (train)")
    parser.add_argument("--sep", default=";")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--access-key")
    parser.add_argument("--secret-key")
    parser.add_argument("--endpoint")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gradewise-{args.command}").getOrCreate()
    _prepare(spark, args)
    data = _read(spark, args)
    exclude = [*args.exclude, *([args.key] if args.key else [])]
    if args.command == "train":
        result = jobs.train_holdout(
            data, args.label, exclude=exclude, key=args.key, model_path=args.model, overwrite=args.overwrite, compat=args.compat
        )
        print(json.dumps(jobs.report(result.metrics, "accuracy")))
    elif args.command == "validate":
        print(json.dumps(jobs.report(jobs.validate(load_model(args.model), data, args.label), "f1")))
    else:
        scored = predict(load_model(args.model), data)
        if args.output:
            scored.write.parquet(args.output)
        if args.label in data.columns:
            print(json.dumps(jobs.report(evaluate(scored, args.label, "prediction"), "f1")))
        if not args.output:
            for row in scored.toJSON().toLocalIterator():
                print(row)
    return 0


if __name__ == "__main__":
    sys.exit(main())
