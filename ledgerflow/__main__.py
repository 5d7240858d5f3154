"""Command line: run one job over a folder of input tables.

    python -m ledgerflow top_growth /data/ans --show 20
    python -m ledgerflow expense_report_from_files /data/zips --registry /data/operators.csv
    python -m ledgerflow incremental_ingest /data/zips --table /data/lake/claims
    spark-submit --py-files ledgerflow.zip -m ledgerflow expense_report /data/ans --output /data/out/report

The result is shown, or written as Parquet to ``--output``.  Jobs that export
files put them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from ledgerflow.plans import (analytics, archive_audit, exports, expenses, filings, from_files, ingest, insights, ledger, listing,
                              pipeline, quarantine, quarterly, ratios, reconciliation, registry, snapshots, warehouse)
from ledgerflow.session import build_session
from ledgerflow.streaming import consolidation, incremental

JOBS = {
    "top_growth": analytics.top_growth,
    "operator_growth": analytics.operator_growth,
    "operator_quarter_totals": analytics.operator_quarter_totals,
    "operator_quarter_ranks": analytics.operator_quarter_ranks,
    "quarter_mean_expense": analytics.quarter_mean_expense,
    "above_average_operators": analytics.above_average_operators,
    "operator_above_average_quarters": analytics.operator_above_average_quarters,
    "above_average_latest_quarters": analytics.above_average_latest_quarters,
    "validated_expenses": pipeline.validated_expenses,
    "enrich_by_cnpj": pipeline.enrich_by_cnpj,
    "aggregate_by_operator_state": pipeline.aggregate_by_operator_state,
    "state_totals": expenses.state_totals,
    "top_states": expenses.top_states,
    "normalize_registry_text": registry.normalize_registry_text,
    "registry_cnpj_validation": registry.registry_cnpj_validation,
    "dedup_registry_by_cnpj": registry.dedup_registry_by_cnpj,
    "registry_duplicate_ids": registry.registry_duplicate_ids,
    "operator_constraint_audit": registry.operator_constraint_audit,
    "claims_lines": ledger.claims_lines,
    "typed_ledger_lines": ledger.typed_ledger_lines,
    "latest_quarter_lines": ledger.latest_quarter_lines,
    "identify_ledger_lines": pipeline.identify_ledger_lines,
    "consolidated_expenses": pipeline.consolidated_expenses,
    "unmatched_registry_ids": ledger.unmatched_registry_ids,
    "stage_metrics": ledger.stage_metrics,
    "ledger_expense_report": pipeline.ledger_expense_report,
    "scan_archives": ingest.scan_archives,
    "zip_first_member": ingest.zip_first_member,
    "csv_encoding_fallback": ingest.csv_encoding_fallback,
    "header_drift_report": ingest.header_drift_report,
    "xlsx_ingest": ingest.xlsx_ingest,
    "latest_archives": ingest.latest_archives,
    "ingest_ledgers": pipeline.ingest_ledgers,
    "expense_report": pipeline.expense_report,
    "csv_export": exports.csv_export,
    "compressed_export": exports.compressed_export,
    "csv_all_strings": exports.csv_all_strings,
    "load_operators": warehouse.load_operators,
    "load_consolidated": warehouse.load_consolidated,
    "load_aggregated": warehouse.load_aggregated,
    "warehouse_load": warehouse.warehouse_load,
    "reprocess_period": warehouse.reprocess_period,
    "typed_ledger_lake": warehouse.typed_ledger_lake,
    "listing_links": listing.listing_links,
    "latest_quarter_archives": listing.latest_quarter_archives,
    "claims_by_account": insights.claims_by_account,
    "operator_quarter_series": insights.operator_quarter_series,
    "late_republications": insights.late_republications,
    "operator_share_by_state": insights.operator_share_by_state,
    "claims_growth_by_state": insights.claims_growth_by_state,
    "account_hierarchy_check": insights.account_hierarchy_check,
    "expenses_as_registered": snapshots.expenses_as_registered,
    "registry_changes": snapshots.registry_changes,
    "rejected_expenses": quarantine.rejected_expenses,
    "expense_overstatement": filings.expense_overstatement,
    "missing_filings": filings.missing_filings,
    "warehouse_by_quarter": quarterly.warehouse_by_quarter,
    "claims_ratio": ratios.claims_ratio,
    "expense_reconciliation": reconciliation.expense_reconciliation,
    "archive_audit": archive_audit.archive_audit,
    "claims_archive_export": exports.claims_archive_export,
}

# Jobs over published files: a folder of ZIP archives and the registry file.
FILE_JOBS = {
    "expense_report_from_files": from_files.expense_report,
    "analytics_from_files": from_files.load_and_answer,
}


def ingest_new_archives(spark, landing: str, table: str):
    """Add the claims lines of archives not yet ingested to ``table``; the record of those seen lies beside it."""
    incremental.run_incremental_ingest(spark, landing, table, f"{table}-checkpoint")
    return incremental.read_ingested(spark, table)


def consolidate_new_lines(spark, landing: str, table: str, registry_file: str):
    """Add ledger-line files not yet seen to the published totals in ``table``."""
    consolidation.run_streaming_consolidation(spark, landing, from_files.registry_rows(spark, registry_file), table, f"{table}-checkpoint")
    return consolidation.read_totals(spark, table)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*JOBS, *FILE_JOBS, "incremental_ingest", "streaming_consolidation"]))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet, or the published files")
    parser.add_argument("--registry", help="registry file, for jobs that start from published files")
    parser.add_argument("--table", help="table that a stream adds to")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", default=None, help="Spark master (default: the one spark-submit sets)")
    args = parser.parse_args(argv)
    if (args.job in FILE_JOBS or args.job == "streaming_consolidation") and not args.registry:
        parser.error(f"{args.job} needs --registry")
    if args.job in ("incremental_ingest", "streaming_consolidation") and not args.table:
        parser.error(f"{args.job} needs --table")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(args.master, 8 if (args.master or "").startswith("local") else None)
    if args.job in FILE_JOBS:
        result = FILE_JOBS[args.job](spark, args.folder, args.registry)
    elif args.job == "incremental_ingest":
        result = ingest_new_archives(spark, args.folder, args.table)
    elif args.job == "streaming_consolidation":
        result = consolidate_new_lines(spark, args.folder, args.table, args.registry)
    else:
        result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
