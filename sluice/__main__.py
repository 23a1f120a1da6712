"""Run one job by name over a folder of Parquet tables.

    python -m sluice JOB SOURCE_DIR [--out PATH] [--show N]
    spark-submit --py-files sluice.zip -m sluice JOB SOURCE_DIR --out PATH

With ``--out`` the result is written there as Parquet (a new folder);
otherwise its first rows are printed. ``python -m sluice --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from .plans import baby_names, clickstream, eventlog, listings, page_events, report, users

JOBS = {
    "report_completeness": report.completeness,
    "report_missing_keys": report.missing_keys,
    "report_unique_pk": report.unique_pk,
    "report_duplicate_pks": report.duplicate_pks,
    "listings_rule_flags": listings.rule_flags,
    "listings_rule_metrics": listings.rule_metrics,
    "listings_format_quarantine": listings.format_quarantine,
    "listings_rule_metrics_stream": listings.rule_metrics_stream,
    "listings_validity_drop": listings.validity_drop,
    "page_events_expect_warn": page_events.expect_warn,
    "page_events_expect_drop": page_events.expect_drop,
    "page_events_expect_fail": page_events.expect_fail,
    "page_events_expect_all_warn": page_events.expect_all_warn,
    "page_events_expect_all_drop": page_events.expect_all_drop,
    "page_events_expect_all_fail": page_events.expect_all_fail,
    "page_events_expect_mixed": page_events.expect_mixed,
    "page_events_rule_metrics": page_events.rule_metrics,
    "page_events_rule_trend": page_events.rule_trend,
    "page_events_title_conflicts": page_events.title_conflicts,
    "page_events_quarantine": page_events.quarantine,
    "page_events_daily_totals": page_events.daily_totals,
    "log_by_workflow": eventlog.log_by_workflow,
    "log_by_table": eventlog.log_by_table,
    "log_latest_update": eventlog.log_latest_update,
    "log_lineage": eventlog.log_lineage,
    "log_lineage_edges": eventlog.log_lineage_edges,
    "log_autoscale": eventlog.log_autoscale,
    "log_utilization": eventlog.log_utilization,
    "log_executors": eventlog.log_executors,
    "log_user_actions": eventlog.log_user_actions,
    "log_runtime_version": eventlog.log_runtime_version,
    "log_data_quality": eventlog.log_data_quality,
    "log_data_quality_stream": eventlog.log_data_quality_stream,
    "log_quality_by_update": eventlog.log_quality_by_update,
    "log_expectation_entries": eventlog.log_expectation_entries,
    "log_expectation_failure_rate": eventlog.log_expectation_failure_rate,
    "log_event_counts": eventlog.log_event_counts,
    "log_update_summary": eventlog.log_update_summary,
    "log_latest_update_per_workflow": eventlog.log_latest_update_per_workflow,
    "log_append_metrics": eventlog.log_append_metrics,
    "users_scd1_without_truncates": users.users_scd1_without_truncates,
    "users_cdc_tombstones": users.users_cdc_tombstones,
    "users_scd2_version_counts": users.users_scd2_version_counts,
    "users_scd2_as_of": users.users_scd2_as_of,
    "users_current_by_city": users.users_current_by_city,
    "users_scd1_file_merge": users.users_scd1_file_merge,
    "clickstream_prepared": clickstream.clickstream_prepared,
    "clickstream_prepared_quarantine": clickstream.clickstream_prepared_quarantine,
    "clickstream_page_totals": clickstream.clickstream_page_totals,
    "clickstream_top_pages": clickstream.clickstream_top_pages,
    "clickstream_top_referrers_summed": clickstream.clickstream_top_referrers_summed,
    "clickstream_top_referrers_per_page": clickstream.clickstream_top_referrers_per_page,
    "clickstream_type_totals": clickstream.clickstream_type_totals,
    "baby_names_silver": baby_names.baby_names_silver,
    "baby_names_top_by_year": baby_names.baby_names_top_by_year,
    "baby_names_county_totals": baby_names.baby_names_county_totals,
    "baby_names_snake_case": baby_names.baby_names_snake_case,
    "baby_names_quarantine": baby_names.baby_names_quarantine,
    "baby_names_year_check": baby_names.baby_names_year_check,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables as NAME.parquet")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
