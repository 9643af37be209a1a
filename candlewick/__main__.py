"""Command-line entry point: run one job over a folder of input tables.

    python -m candlewick features     --tables DIR --out DIR
    python -m candlewick training-set --tables DIR --out DIR
    python -m candlewick train        --tables DIR --out DIR [--trials N]
    python -m candlewick predict      --tables DIR --model DIR --out DIR
    python -m candlewick upsert       --tables DIR --state DIR
    python -m candlewick refresh      --tables DIR --state DIR

``upsert`` and ``refresh`` take ``--batches-per-commit N`` to catch up on many load days.
Output folders must not exist yet; state folders are created or resumed.
The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="candlewick")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("features", "training-set", "train", "predict", "upsert", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        if name in ("upsert", "refresh"):
            p.add_argument("--state", required=True, help="folder that keeps the tables from run to run")
        else:
            p.add_argument("--out", required=True, help="new folder for the results")
        if name == "train":
            p.add_argument("--trials", type=int, default=50, help="random-search trials for the tuned challenger")
        if name == "predict":
            p.add_argument("--model", required=True, help="folder of a model saved by the train job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"candlewick-{args.job}").getOrCreate()

    if args.job == "features":
        from candlewick.plans.feature_tables import enhanced_features_table

        enhanced_features_table(spark, args.tables).write.parquet(args.out)
    elif args.job == "training-set":
        from candlewick.plans.training_tables import write_training_set

        write_training_set(spark, args.tables, args.out)
    elif args.job == "train":
        from candlewick.plans.modeling import train_direction_model

        train_direction_model(spark, args.tables, out_dir=args.out, trials=args.trials).show(truncate=False)
    elif args.job == "predict":
        from candlewick.plans.modeling import predict_latest_signals

        predict_latest_signals(spark, args.tables, args.model, out_dir=args.out)
    elif args.job == "upsert":
        from candlewick.plans.maintenance import upsert_bar_corrections

        upsert_bar_corrections(spark, args.tables, args.state)
    elif args.job == "refresh":
        from candlewick.plans.maintenance import refresh_feature_table

        refresh_feature_table(spark, args.tables, args.state)


if __name__ == "__main__":
    main()
