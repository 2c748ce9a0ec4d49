"""Command line: refresh the raw, silver and gold outputs under LAKE_ROOT.

``python -m incident_lake TABLES_DIR LAKE_ROOT`` starts from the three raw feed
tables in TABLES_DIR.  ``python -m incident_lake --collisions CSV --weather CSV
--holidays JSON LAKE_ROOT`` starts from the source files: each is a file or a
folder of files, the holidays one JSON array per file.  Exits 0 on success, 1 on any
error and 130 when interrupted.
"""

from __future__ import annotations

import argparse
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="incident_lake", description=__doc__)
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("lake_root")
    files = [parser.add_argument(f"--{name}").dest for name in ("collisions", "weather", "holidays")]
    parser.add_argument("--one-record-per-line", action="store_true", help="no CSV cell holds a line break: read large files without a shuffle")
    args = parser.parse_args(argv)
    given = [getattr(args, name) for name in files if getattr(args, name)]
    if len(given) != (0 if args.tables_dir else 3):
        parser.error("give either TABLES_DIR or all of --collisions, --weather and --holidays")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    try:
        from pyspark.sql import SparkSession

        from incident_lake.plans.pipeline import RawFeeds, run_from_landed_files, run_full_refresh
        from incident_lake.sources.tables import holiday_replies, raw_collisions, raw_weather
        from incident_lake.workspace import LakePaths

        spark = SparkSession.builder.appName("incident_lake").getOrCreate()
        if given:
            run_from_landed_files(spark, *given, LakePaths(args.lake_root), multi_line=not args.one_record_per_line)
            return 0
        feeds = RawFeeds(
            raw_collisions(spark, args.tables_dir),
            holiday_replies(spark, args.tables_dir),
            raw_weather(spark, args.tables_dir),
        )
        run_full_refresh(spark, feeds, LakePaths(args.lake_root))
        return 0
    except KeyboardInterrupt:
        return 130
    except Exception:
        logging.getLogger("incident_lake").exception("pipeline failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
