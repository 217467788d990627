"""The whole dashboard for every case in one job.

The selection is computed once and checkpointed, then every view is derived from it
and written as a Parquet table partitioned by case_id (the graph export as JSON
lines). The headline figures are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accounts, flows, geo, graph, metrics, selection
from ledgerflow.operators.workbook_rows import with_row_order
from ledgerflow.plans import cases
from ledgerflow.plans.workbook_jobs import workbook_ingest
from ledgerflow.schema import to_ledger
from ledgerflow.session import cut_lineage, work_path
from ledgerflow.sources.tables import read_ledger, read_picks, read_workbooks


# What the views read; phones, account types and transfer ids stay in the ledger.
VIEW_COLUMNS = sorted({*cases.GEO_COLUMNS, *cases.CANDLE_COLUMNS, *metrics.DIMENSIONS})


def by_case(df: DataFrame) -> DataFrame:
    """Group rows by case before a per-case write, with the rebalance hint.

    Each task then writes few case folders, while adaptive execution splits a case
    holding most of the rows over several tasks and merges small ones, with no extra
    sampling pass over the view.
    """
    return df.hint("rebalance", "case_id")


def run_case_dashboard(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return write_dashboard(read_ledger(spark, tables_dir), read_picks(spark, tables_dir), out_dir)


def write_dashboard(ledger: DataFrame, picks: DataFrame, out_dir: str) -> DataFrame:
    """Write every view of every case below out_dir and return the headline figures."""
    sel = cut_lineage(selection.select_transactions(ledger, picks, columns=VIEW_COLUMNS))
    nodes = flows.flow_nodes(sel)
    views = {
        "category_shares": by_case(metrics.category_shares(sel, ["case_id"])),
        # Stays dealt by account: its texts are too long to be moved again for each case.
        "account_summaries": cases.summary_display(accounts.account_summary(ledger, sel, with_text=True)),
        "timeline_candles": by_case(cases.timeline_charts(sel)),
        "flow_nodes": by_case(nodes),
        "flow_links": by_case(flows.flow_links(sel, nodes)),
        # Labels and arrowheads are drawn after the move.
        "map_layers": geo.map_layers(by_case(cases.segments(sel))),
    }
    for name, df in views.items():
        df.write.partitionBy("case_id").parquet(f"{out_dir}/{name}", compression="zstd")
    graph.write_export(by_case(cases.graph_records(sel)), f"{out_dir}/graph_export", ["case_id"])
    figures = metrics.case_figures(sel, picks)
    figures.write.parquet(f"{out_dir}/figures")
    return ledger.sparkSession.read.parquet(f"{out_dir}/figures").select(*figures.columns)


def case_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard job into out_dir, or a fresh folder below the shared checkpoint folder."""
    return run_case_dashboard(spark, tables_dir, out_dir or work_path(spark, "case_dashboard"))


def uploaded_case_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard on uploaded workbooks instead of a transfers table.

    Writes the ledger made from the workbooks to ``ledger``, rejected rows to
    ``uploads/quarantine``, and every view per case, transaction details included. Returns the
    account summaries.
    """
    out = out_dir or work_path(spark, "uploaded_case_dashboard")
    rows = workbook_ingest(spark, tables_dir, f"{out}/uploads")
    to_ledger(with_row_order(rows, read_workbooks(spark, tables_dir))).write.parquet(f"{out}/ledger")
    ledger, picks = spark.read.parquet(f"{out}/ledger"), read_picks(spark, tables_dir)
    write_dashboard(ledger, picks, out)
    sel = cut_lineage(selection.select_transactions(ledger, picks))
    by_case(cases.details(sel)).write.partitionBy("case_id").parquet(f"{out}/transaction_details")
    accounts.account_summary(ledger, sel).write.parquet(f"{out}/summaries")
    return spark.read.parquet(f"{out}/summaries")
