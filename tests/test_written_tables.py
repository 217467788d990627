"""Jobs write the tables they promise, go on after a stop, and split very common keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

from table_sets import tables
from ledgerflow.operators import accounts, components, selection
from ledgerflow.operators import workbook_rows as wr
from ledgerflow.plans import graphs, stream_jobs, workbook_jobs
from ledgerflow.schema import to_ledger
from ledgerflow.sources.tables import read_workbooks
from sql_check import spark_rows
from test_workbooks import row, sheet
from xlsx_writer import workbook


def test_name_graph_writes_nodes_and_edges(spark, scratch):
    out = os.path.join(scratch, "graph")
    edges = graphs.ledger_name_graph(spark, tables("sf0.001"), out)
    names = {r.name for r in spark.read.parquet(f"{out}/nodes").collect()}
    assert {r.name_a for r in edges.collect()} <= names and edges.count() > 0


def test_workbooks_become_a_ledger_next_to_a_damaged_file(spark, scratch):
    # Made-up uploads; the second one is damaged on purpose.
    good = workbook(sheet([row(1, 45292.5, 10.0), row(2, 20240101, 5.0), row(3, 45293.5, 7.0)]))
    files = [(1, "a.xlsx", dt.datetime(2024, 1, 1), len(good), good), (2, "b.xlsx", dt.datetime(2024, 1, 1), 99, good[:99])]
    schema = "file_id long, file_name string, modified_at timestamp_ntz, size_bytes long, content binary"
    spark.createDataFrame(files, schema).write.parquet(os.path.join(scratch, "workbooks.parquet"))
    out = os.path.join(scratch, "out")
    rows = workbook_jobs.workbook_ingest(spark, scratch, out)
    ledger = to_ledger(wr.with_row_order(rows, read_workbooks(spark, scratch)))
    rejected = {(r.file_id, r.sheet_row, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {(1, 3, "bad_time"), (2, None, "unreadable_file")}
    picks = spark.createDataFrame([(1, 7, "account", "A1")], "pick_id long, case_id long, kind string, value string")
    summary = accounts.account_summary(ledger, selection.select_transactions(ledger, picks))
    assert {(r.account, r.total_sent, r.total_received) for r in summary.collect()} == {("A1", 17, 0), ("A2", 0, 17)}


def test_stream_goes_on_from_its_state_folder(spark, scratch):
    first = spark_rows(stream_jobs.stream_account_totals(spark, tables("sf0.001"), scratch))
    assert first and spark_rows(stream_jobs.stream_account_totals(spark, tables("sf0.001"), scratch)) == first


def test_replayed_batch_counts_once_and_whole_writes_keep_all_keys(spark, scratch, monkeypatch):
    from ledgerflow.streaming import versioned

    monkeypatch.setattr(versioned, "WHOLE_EVERY", 2)
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    table = versioned.BatchTable(spark, scratch, rows.schema, ["k"])
    assert table.latest().count() == 0
    table.write(rows, 0)
    for batch in (1, 1, 2, 3):
        table.write(spark.createDataFrame([(None, 10 + batch)], rows.schema), batch)
    assert spark_rows(table.latest()) == {("a", 1): 1, (None, 13): 1}
    assert spark_rows(table.before(2)) == {("a", 1): 1, (None, 11): 1}


def test_hub_rows_are_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        edges = spark.range(1, 100_000, 1, 8).select(
            F.sha1(F.col("id").cast("string")).alias("hi"), F.when(F.col("id") % 10 < 7, "!").otherwise(F.concat(F.lit("!"), "id")).alias("lo")
        )
        linked = components._large_star(edges)
        linked.collect()
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_table_without_keys_keeps_all_rows_in_few_folders(spark, scratch, monkeypatch):
    from ledgerflow.streaming import versioned

    monkeypatch.setattr(versioned, "WHOLE_EVERY", 3)
    schema = spark.createDataFrame([(1,)], "n long").schema
    table = versioned.BatchTable(spark, scratch, schema)
    for batch in (0, 1, 2, 3, 3, 4):
        table.write(spark.createDataFrame([(batch,), (7,)], schema), batch)
    assert spark_rows(table.latest()) == {(0,): 1, (1,): 1, (2,): 1, (3,): 1, (4,): 1, (7,): 5}
    assert spark_rows(table.before(3)) == {(0,): 1, (1,): 1, (2,): 1, (7,): 3}
    # Batch 3 was written whole, so the older folders are no longer read.
    assert {path.split("/batches/")[1][0] for path in table.latest().inputFiles()} == {"3", "4"}
