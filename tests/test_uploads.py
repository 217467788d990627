"""From uploaded workbooks to the dashboard, and from one version of a workbook to the next."""

import datetime as dt
import os
import tracemalloc
from collections import Counter

from ledgerflow.operators import workbook_rows as wr
from ledgerflow.plans import cases, dashboard, workbook_jobs
from ledgerflow.schema import SOURCE_COLUMNS
from ledgerflow.sources import workbooks as source
from sql_check import spark_rows
from table_sets import tables
from test_workbooks import row, sheet
from xlsx_writer import workbook


def upload(spark, folder, files):
    """Write made-up uploads (file_id, file_name, day, content) as a workbooks table."""
    rows = [(i, name, dt.datetime(2024, 1, day), len(content), content) for i, name, day, content in files]
    table = spark.createDataFrame(
        rows, "file_id long, file_name string, modified_at timestamp_ntz, size_bytes long, content binary"
    )
    table.write.parquet(os.path.join(folder, "workbooks.parquet"))
    return table


def test_uploads_give_the_same_summaries_as_a_transfers_table(spark, scratch):
    out = os.path.join(scratch, "out")
    found = dashboard.uploaded_case_dashboard(spark, tables("sf0.001"), out)
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() == ledger.select("row_ord").distinct().count() > 0
    ledger.write.parquet(os.path.join(scratch, "transfers.parquet"))
    picks = spark.read.parquet(os.path.join(tables("sf0.001"), "watch_picks.parquet"))
    picks.write.parquet(os.path.join(scratch, "watch_picks.parquet"))
    assert spark_rows(found) == spark_rows(cases.account_summary(spark, scratch)) and found.count() > 0
    details = spark.read.parquet(f"{out}/transaction_details")
    assert details.count() == cases.select_transactions(spark, scratch).count()
    views = {"figures", "category_shares", "timeline_candles", "flow_links", "map_layers", "graph_export"}
    assert views <= set(os.listdir(out))


def test_rows_follow_upload_time_then_file_then_sheet(spark, scratch):
    files = [(5, "a", 3), (3, "b", 3), (9, "c", 1), (1, "d", 9)]
    table = upload(spark, scratch, [(i, n, d, workbook(sheet([row(10 * i + k, 45292.5, 1.0) for k in (1, 2)]))) for i, n, d in files])
    rows = wr.with_row_order(workbook_jobs.workbook_ingest(spark, scratch), table)
    assert [r.txn_id for r in rows.orderBy("row_ord").collect()] == [91, 92, 31, 32, 51, 52, 11, 12]


def test_changes_turn_each_version_into_the_next(spark, scratch):
    first = [row(1, 45292.5, 10.0), row(2, 45292.5, 5.0), row(2, 45292.5, 5.0), row(3, "bad", 1.0)]
    versions = [
        (1, "a", 1, first), (7, "a", 2, [*first[:2], row(4, 45292.5, None)]), (4, "a", 4, []), (5, "a", 4, first[:1]),
        (6, "b", 1, first),
    ]
    files = [(i, n, d, workbook(sheet(rows))) for i, n, d, rows in versions]
    # One damaged version and one without a header lie between the others.
    files += [(2, "a", 3, files[0][3][:150]), (3, "a", 3, workbook(sheet(first, ["ID"])))]
    upload(spark, scratch, files)
    changes = workbook_jobs.workbook_changes(spark, scratch)
    assert {(r.file_id, r.previous_file_id, r.txn_id, r.change) for r in changes.collect()} == {
        (7, 1, 2, -1), (7, 1, 4, 1), (4, 7, 1, -1), (4, 7, 2, -1), (4, 7, 4, -1), (5, 4, 1, 1),
    }


def test_changes_account_for_all_rows_of_real_chains(spark):
    folder = tables("sf0.1")
    rows = wr.ingested(wr.typed_rows(source.raw_sheet_rows(source_table := spark.read.parquet(f"{folder}/workbooks.parquet"))))
    held: dict[int, Counter] = {}
    for r in rows.select("file_id", *SOURCE_COLUMNS).collect():
        held.setdefault(r[0], Counter())[tuple(r[1:])] += 1
    changed = 0
    for r in workbook_jobs.workbook_changes(spark, folder).collect():
        older, newer = held[r.previous_file_id], held[r.file_id]
        assert newer[tuple(r[3:])] - older[tuple(r[3:])] == r.change != 0
        changed += 1
    names = Counter(r.file_name for r in source_table.select("file_name").collect())
    assert max(names.values()) > 1 and changed > 0


def test_large_sheet_is_read_in_bounded_memory():
    """Finished rows wait as Arrow batches; Python holds one chunk of them at a time."""
    content = workbook(sheet([row(i, 45292.5, 1.0) for i in range(3 * source.CHUNK_ROWS)]))

    def peak(rows_held: int) -> int:
        source.CHUNK_ROWS, before = rows_held, source.CHUNK_ROWS
        tracemalloc.start()
        try:
            batches = list(source._sheet_batches(content, {"file_id": 1, "file_name": "large"}))
            assert sum(len(b) for b in batches) == 3 * before
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            source.CHUNK_ROWS = before

    assert peak(500) < peak(10**9) / 3


def test_damage_at_the_end_of_a_sheet_rejects_all_of_it(monkeypatch):
    monkeypatch.setattr(source, "CHUNK_ROWS", 2)
    good = workbook(sheet([row(i, 45292.5, 1.0) for i in range(9)]))

    read = source.read_first_sheet

    def broken(content):
        date1904, rows = read(content)

        def some():
            for r in rows:
                if r[0] == 9:
                    raise source.UnreadableWorkbook("cut off")
                yield r

        return date1904, some()

    monkeypatch.setattr(source, "read_first_sheet", broken)
    batch = source.pa.table({"file_id": [1], "file_name": ["a"], "content": [good]}).to_batches()[0]
    found = [r for b in source._parse_batches(iter([batch])) for r in b.to_pylist()]
    assert [(r["file_id"], r["status"]) for r in found] == [(1, source.UNREADABLE)]
