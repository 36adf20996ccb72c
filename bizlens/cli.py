"""Command line for the batch jobs.

``run NAME`` runs any job of ``bizlens.plans`` taking ``(spark, tables_dir)``
and writes its result as Parquet; ``refresh`` replaces a range of the stored
feed rollups; ``ingest`` publishes the clean feed events; ``stream`` keeps a
feed rollup table up to date from arriving log files (restartable from its
checkpoint).
"""

from __future__ import annotations

import argparse
import importlib

from bizlens.session import build_session

PLAN_MODULES = ["ab_test", "call_centre", "coverage", "documents", "feed", "gym", "mobile", "ticket"]


def _find(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"bizlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"unknown job {name}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="bizlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("run")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    f = sub.add_parser("refresh")
    f.add_argument("--tables", required=True)
    f.add_argument("--visits", required=True)
    f.add_argument("--engagement", required=True)
    f.add_argument("--start", required=True)
    f.add_argument("--end", required=True)
    i = sub.add_parser("ingest")
    i.add_argument("--tables", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--quarantine", required=True)
    st = sub.add_parser("stream")
    st.add_argument("rollup", choices=["visits", "engagement"])
    st.add_argument("--source", required=True, help="folder (or file) the feed log files arrive in")
    st.add_argument("--table", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = p.parse_args(argv)
    spark = build_session("bizlens")
    if args.cmd == "run":
        _find(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.cmd == "refresh":
        from bizlens.plans.feed import feed_rollup_refresh
        rows = feed_rollup_refresh(spark, args.tables, args.visits, args.engagement, args.start, args.end)
        print(f"refreshed {rows.count()} visits rows")
    elif args.cmd == "ingest":
        from bizlens.plans.feed import feed_log_ingest
        feed_log_ingest(spark, args.tables, args.out, args.quarantine)
    elif args.cmd == "stream":
        from bizlens.streaming import feed_rollups
        start = feed_rollups.stream_visits_rollup if args.rollup == "visits" else feed_rollups.stream_engagement_rollup
        start(spark, args.source, args.table, args.checkpoint, available_now=not args.continuous).awaitTermination()


if __name__ == "__main__":
    main()
