"""Command line: ``python -m feedwork [JOB] --tables DIR``.

Runs one job over the parquet tables in DIR and prints a sample of its
result. Without a job name it runs the order extract of the first ten
orders, the default entry point. ``--list`` shows the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedwork.plans import order_changes, orders, sales, sensors, streams, tagged, words
from feedwork.schemas import STORE_FEED
from feedwork.session import build_session
from feedwork.sources.feeds import landing_stream
from feedwork.streaming.live import LiveSalesTotal

JOBS = {
    "order_extract_first_ten": orders.order_extract_first_ten,
    "order_extract_full": orders.order_extract_full,
    "order_extract_incremental": orders.order_extract_incremental,
    "order_envelope": orders.order_envelope,
    "order_nest_record": orders.order_nest_record,
    "order_nest_full_fields": orders.order_nest_full_fields,
    "order_scan_bound_source": orders.order_scan_bound_source,
    "distinct_source_ids": orders.distinct_source_ids,
    "order_source_counts": orders.order_source_counts,
    "order_change_sync": order_changes.order_change_sync,
    "order_status_history": order_changes.order_status_history,
    "order_status_flow": order_changes.order_status_flow,
    "order_copy_audit": order_changes.order_copy_audit,
    "store_day_report": sales.store_day_report,
    "sales_with_store_names": sales.sales_with_store_names,
    "sales_lines_clean": sales.sales_lines_clean,
    "sales_line_quarantine": sales.sales_line_quarantine,
    "parse_sales_strict": sales.parse_sales_strict,
    "store_totals": sales.store_totals,
    "store_running_total": sales.store_running_total,
    "sales_dedup_total": sales.sales_dedup_total,
    "sales_running_total_batch": sales.sales_running_total_batch,
    "sales_running_total_stream": streams.sales_running_total_stream,
    "sales_running_total_dedup_stream": streams.sales_running_total_dedup_stream,
    "sales_total_latest": streams.sales_total_latest,
    "store_feed_ingest": streams.store_feed_ingest,
    "sensor_readings_clean": sensors.sensor_readings_clean,
    "sensor_line_quarantine": sensors.sensor_line_quarantine,
    "parse_readings_strict": sensors.parse_readings_strict,
    "sensor_key_value": sensors.sensor_key_value,
    "sensor_event_time": sensors.sensor_event_time,
    "sensor_window_min_batch": sensors.sensor_window_min_batch,
    "sensor_window_min_on_time": sensors.sensor_window_min_on_time,
    "sensor_late_lines": sensors.sensor_late_lines,
    "sensor_late_counts": sensors.sensor_late_counts,
    "sensor_dedup_lines": sensors.sensor_dedup_lines,
    "sensor_file_quality": sensors.sensor_file_quality,
    "sensor_outages": sensors.sensor_outages,
    "sensor_file_load_strict": sensors.sensor_file_load_strict,
    "sensor_window_min_stream": streams.sensor_window_min_stream,
    "sensor_window_min_batched_watermark": streams.sensor_window_min_batched_watermark,
    "sensor_window_min_merge": streams.sensor_window_min_merge,
    "sensor_feed_ingest": streams.sensor_feed_ingest,
    "file_keywords": words.file_keywords,
    "text_line_scan": words.text_line_scan,
    "split_words": words.split_words_job,
    "word_pairs": words.word_pairs_job,
    "word_pairs_strict": words.word_pairs_strict,
    "word_count_batch": words.word_count_batch,
    "word_count_per_path": words.word_count_per_path,
    "word_count_topk": words.word_count_topk,
    "word_count_approx_distinct": words.word_count_approx_distinct,
    "word_heavy_hitters": words.word_heavy_hitters,
    "word_count_documents": words.word_count_documents,
    "running_word_count_batch": words.running_word_count_batch,
    "occurrence_count": words.occurrence_count,
    "word_count_stream": streams.word_count_stream,
    "running_word_count_stream": streams.running_word_count_stream,
    "tag_routing": tagged.tag_routing,
    "tag_routing_stream": streams.tag_routing_stream,
    "tag_unmatched": tagged.tag_unmatched,
    "route_events": tagged.route_events,
    "route_counts": tagged.route_counts,
    "route_running_sum": tagged.route_running_sum,
    "parity_split_stream": streams.parity_split_stream,
    "parity_counts": tagged.parity_counts,
    "increment": tagged.increment,
    "rolling_sum_batch": tagged.rolling_sum_batch,
    "rolling_sum_stream": streams.rolling_sum_stream,
    "tagged_dedup": tagged.tagged_dedup,
    "tagged_dedup_stream": streams.tagged_dedup_stream,
}

DEFAULT_JOB = "order_extract_first_ten"


def follow_sales(spark: SparkSession, folder: str, run_dir: str, interval: float) -> int:
    """Print the shared sales total whenever it changes, until interrupted."""
    feed = landing_stream(spark, folder, STORE_FEED)
    job, shown = LiveSalesTotal(spark, feed, run_dir, f"{interval} seconds"), None
    try:
        while not job.wait(interval):
            now = job.total().first()
            if now != shown:
                print(f"{now['lines']} lines, total {now['total']}", flush=True)
            shown = now
    except KeyboardInterrupt:
        pass
    finally:
        job.stop()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedwork", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB, help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet files "
                        "(for text_line_scan: the folder the text files land in)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--live", metavar="FOLDER", help="keep the shared sales total over the files landing in FOLDER, "
                        "with its state in --run, and print it whenever it changes, until interrupted")
    parser.add_argument("--run", help="run folder of --live; the same folder resumes")
    parser.add_argument("--interval", type=float, default=1.0, help="seconds between looks for new files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.live:
        if not args.run:
            parser.error("--run is required")
        return follow_sales(build_session(args.master), args.live, args.run, args.interval)
    if not args.tables:
        parser.error("--tables is required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
