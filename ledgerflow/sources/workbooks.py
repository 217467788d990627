"""Uploaded .xlsx ledger exports as Spark rows, one per sheet row, cells still raw.

Files are read where they are stored: ``mapInArrow`` runs the cell reader on each
task's files and emits, per data row, the kind and text of the 17 ledger cells found
by exact header text. A file that cannot be opened, or lacks a ledger header, gives
one status row instead. As damage may show at a sheet's end, a file's rows wait, in
compact Arrow batches, until all of it is parsed. Typing and rejection happen in Spark
expressions afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.functions.xlsx import UnreadableWorkbook, read_first_sheet
from ledgerflow.schema import HEADERS, SOURCE_COLUMNS
from ledgerflow.session import ship_package_code

OK, UNREADABLE, MISSING_HEADER = "ok", "unreadable_file", "missing_header"
CHUNK_ROWS = 5000

RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date1904", T.BooleanType()),
        T.StructField("sheet_row", T.IntegerType()),
    ]
    + [T.StructField(f"k_{c}", T.StringType()) for c in SOURCE_COLUMNS]
    + [T.StructField(f"v_{c}", T.StringType()) for c in SOURCE_COLUMNS]
)
_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def _sheet_batches(content: bytes, file: dict) -> Iterator[pa.RecordBatch]:
    """Batches of a workbook's data rows; file holds the columns that all of them share."""
    date1904, sheet = read_first_sheet(content)
    header = next(sheet, None)
    positions: dict[str, int] = {}
    if header is not None and header[0] == 1:
        for col, (_, text) in sorted(header[1].items()):
            positions.setdefault(text, col)
        header = None
    wanted = {c: positions.get(h) for c, h in HEADERS.items()}
    if any(p is None for p in wanted.values()):
        for _ in sheet:
            pass
        yield _batch([file | {"status": MISSING_HEADER}])
        return
    rows: list[dict] = []
    for sheet_row, cells in sheet:
        if not cells:
            continue
        row = file | {"status": OK, "date1904": date1904, "sheet_row": sheet_row}
        for c, p in wanted.items():
            row[f"k_{c}"], row[f"v_{c}"] = cells.get(p, (None, None))
        rows.append(row)
        if len(rows) >= CHUNK_ROWS:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, file_name, content in zip(*batch.columns):
            file = {"file_id": file_id.as_py(), "file_name": file_name.as_py()}
            try:
                yield from list(_sheet_batches(content.as_py() or b"", file))
            except UnreadableWorkbook:
                yield _batch([file | {"status": UNREADABLE}])


def raw_sheet_rows(versions: DataFrame) -> DataFrame:
    """Raw cells of each workbook version's first sheet (input: file_id, file_name, content).

    Files are first rebalanced by file_id: adaptive execution then spreads them over
    tasks of about the advisory partition size, so parsing (Python, slower than moving
    the bytes) runs in parallel and each task holds a bounded amount of file content.
    """
    ship_package_code()
    files = versions.select("file_id", "file_name", "content").hint("rebalance", "file_id")
    out = files.mapInArrow(_parse_batches, RAW_SCHEMA)
    return out.withColumn("sheet_row", F.col("sheet_row").cast("int"))


def latest_versions(workbooks: DataFrame) -> DataFrame:
    """file_id of the newest version of every file_name (ties: greatest file_id).

    Only the small metadata columns are scanned here; file contents are read later,
    and only for these versions.
    """
    return workbooks.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    ).select("file_id")
