"""Command line for the batch jobs.

    python -m revlens run-all --source S --sink K [--as-of D] [--mode overwrite]
    python -m revlens run --job business|checkins|words|users|trending|classifier|recommender --source S --sink K
    python -m revlens refresh --source S --root R [--as-of D]
    python -m revlens withdraw --source S --root R [--files F ...]
    python -m revlens erase --source S --target T [--user-ids U ...]
    python -m revlens land --source S --root R
    python -m revlens land-json --source S --root R
    python -m revlens merge --dataset business|user --source S --target T
    python -m revlens backfill --source S --sink K [--first 2022-01] [--last 2022-12]

``--source`` is a folder of ``<table>.parquet`` inputs, or of ``<table>.json``
files for ``land-json``, whose ``--root`` the other commands take as source.
``--endpoint URL`` names the object store of ``s3a://`` locations.  Each command prints
one line per output and exits with a non-zero status when the job fails.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("run-all", help="write all reports and train both models")
    run_all.add_argument("--source", required=True)
    run_all.add_argument("--sink", required=True, help="root folder for reports and models")
    run_all.add_argument("--as-of", default=None, help="report date yyyy-MM-dd")
    run_all.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    run = sub.add_parser("run", help="write the reports of one job, or train one model")
    run.add_argument("--job", required=True, choices=["business", "checkins", "words", "users", "trending", "classifier",
                                                      "recommender"])
    run.add_argument("--source", required=True)
    run.add_argument("--sink", required=True, help="root folder for reports, or the model's folder")
    run.add_argument("--as-of", default=None, help="report date yyyy-MM-dd")
    refresh = sub.add_parser("refresh", help="apply delivered lines and write the reports anew")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--root", required=True, help="folder for the refreshed tables and reports")
    refresh.add_argument("--as-of", default=None, help="report date yyyy-MM-dd")
    withdraw = sub.add_parser("withdraw", help="take faulty delivered files back out of refreshed tables and reports")
    withdraw.add_argument("--source", required=True)
    withdraw.add_argument("--root", required=True, help="folder of the refreshed tables and reports")
    withdraw.add_argument("--files", nargs="+", default=None, help="default: the last file of each dataset")
    withdraw.add_argument("--as-of", default=None, help="report date yyyy-MM-dd")
    erase = sub.add_parser("erase", help="write the tables without deleted user accounts")
    erase.add_argument("--source", required=True)
    erase.add_argument("--target", required=True, help="folder for the cleaned tables")
    erase.add_argument("--user-ids", nargs="+", default=None, help="default: all accounts that are named but don't exist")
    land = sub.add_parser("land", help="land raw delivered lines as typed tables")
    land.add_argument("--source", required=True)
    land.add_argument("--root", required=True, help="folder for landed and quarantined tables")
    land_json = sub.add_parser("land-json", help="land JSON-lines files as the tables the reports start from")
    land_json.add_argument("--source", required=True)
    land_json.add_argument("--root", required=True, help="folder for landed and quarantined tables")
    merge = sub.add_parser("merge", help="upsert delivered snapshots into a versioned table")
    merge.add_argument("--dataset", required=True, choices=["business", "user"])
    merge.add_argument("--source", required=True)
    merge.add_argument("--target", required=True, help="versioned table folder")
    backfill = sub.add_parser("backfill", help="trending report at every month end of a range")
    backfill.add_argument("--source", required=True)
    backfill.add_argument("--sink", required=True)
    backfill.add_argument("--first", default="2022-01")
    backfill.add_argument("--last", default="2022-12")
    for command in sub.choices.values():
        command.add_argument("--endpoint", default=None, help="object store endpoint, addressed path-style")
    return parser


def _run_job(spark, args) -> list[tuple]:
    from revlens.ml import classifier, recommender
    from revlens.plans import jobs, trending, users

    whole = {"business": jobs.run_business_reports, "checkins": jobs.run_checkin_reports, "words": jobs.run_review_word_reports,
             "classifier": classifier.train_review_classifier_job, "recommender": recommender.train_review_recommender_job}
    if args.job in whole:
        return whole[args.job](spark, args.source, args.sink).collect()
    dated = {"users": users.user_details_job, "trending": trending.trending_businesses_job}
    return [("rows", dated[args.job](spark, args.source, as_of=args.as_of, sink=args.sink).count())]


def _run(spark, args) -> list[tuple]:
    if args.command == "run":
        return _run_job(spark, args)
    if args.command == "refresh":
        from revlens.plans.refresh import refresh_reports_from_deliveries

        return refresh_reports_from_deliveries(spark, args.source, args.root, args.as_of).collect()
    if args.command == "withdraw":
        from revlens.plans.refresh import withdraw_deliveries

        return withdraw_deliveries(spark, args.source, args.root, args.files, args.as_of).collect()
    if args.command == "erase":
        from revlens.plans.erasure import erase_users

        return erase_users(spark, args.source, args.target, args.user_ids).collect()
    if args.command == "run-all":
        from revlens.plans.jobs import run_all_jobs

        return run_all_jobs(spark, args.source, args.sink, args.as_of, args.mode).collect()
    if args.command == "land":
        from revlens.sources.landing import land_raw_datasets_job

        return land_raw_datasets_job(spark, args.source, args.root).collect()
    if args.command == "land-json":
        from revlens.sources.landing import land_json_datasets

        return land_json_datasets(spark, args.source, args.root).collect()
    if args.command == "merge":
        from revlens.plans import snapshots

        job = (snapshots.merge_business_snapshots_job if args.dataset == "business"
               else snapshots.merge_user_snapshots_job)
        return [("rows", job(spark, args.source, args.target).count())]
    from pyspark.sql import functions as F

    from revlens.plans.trending import trending_backfill_job

    report = trending_backfill_job(spark, args.source, args.first, args.last, args.sink)
    return report.groupBy("as_of").agg(F.count(F.lit(1))).orderBy("as_of").collect()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from revlens.session import build_session

    spark = build_session(f"revlens-{args.command}")
    try:
        if args.endpoint:
            from revlens.sources.storage import configure_object_store

            configure_object_store(spark, args.endpoint)
        for row in _run(spark, args):
            print("\t".join(str(v) for v in row))
    except Exception as error:
        print(f"revlens: {args.command} failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
