"""Expected-result SQL (DuckDB dialect) for the whole-ledger jobs in ``ledger_reports``.

Each constant states one job's result directly over the ``transfers`` table; the test
suite runs it in DuckDB and compares it with the Spark job.
"""

from ledgerflow.plans.case_sql import PURPOSE_LABEL, TYPE_LABEL

SOURCE_COLUMNS = (
    "txn_id, ts, amount, txn_type, purpose, sender_account, sender_name, sender_phone, "
    "sender_account_type, sender_branch, sender_balance, receiver_account, receiver_name, "
    "receiver_phone, receiver_account_type, receiver_branch, receiver_balance"
)

LEDGER_LOAD = f"SELECT row_ord, {SOURCE_COLUMNS} FROM transfers"

ACCOUNT_LEGS = """
SELECT row_ord, CAST(0 AS INTEGER) AS side, sender_account AS account, sender_name AS name, sender_phone AS phone,
       sender_account_type AS account_type, sender_branch AS branch, sender_balance AS balance,
       receiver_account AS counterparty_account, receiver_branch AS counterparty_branch, ts, amount, txn_type
FROM transfers
UNION ALL
SELECT row_ord, 1, receiver_account, receiver_name, receiver_phone, receiver_account_type, receiver_branch,
       receiver_balance, sender_account, sender_branch, ts, amount, txn_type
FROM transfers
"""

ACCOUNT_TOTALS = """
WITH legs AS (
  SELECT sender_account AS account, 0 AS side, amount FROM transfers
  UNION ALL SELECT receiver_account, 1, amount FROM transfers
)
SELECT account,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 0), 0) AS DECIMAL(28,2)) AS total_sent,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 1), 0) AS DECIMAL(28,2)) AS total_received,
       CAST(COUNT(*) FILTER (WHERE side = 0) AS BIGINT) AS count_sent,
       CAST(COUNT(*) FILTER (WHERE side = 1) AS BIGINT) AS count_received
FROM legs WHERE account IS NOT NULL GROUP BY account
"""

BRANCH_TOTALS_SENT = """
SELECT sender_account AS account, receiver_branch AS branch, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM transfers WHERE sender_account IS NOT NULL AND receiver_branch IS NOT NULL GROUP BY 1, 2
"""

BRANCH_TOTALS_RECEIVED = """
SELECT receiver_account AS account, sender_branch AS branch, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM transfers WHERE receiver_account IS NOT NULL AND sender_branch IS NOT NULL GROUP BY 1, 2
"""

LEDGER_CATEGORY_SHARES = """
WITH dims AS (
  SELECT 'purpose' AS dimension, purpose AS value FROM transfers
  UNION ALL SELECT 'txn_type', txn_type FROM transfers
  UNION ALL SELECT 'sender_name', sender_name FROM transfers
  UNION ALL SELECT 'receiver_name', receiver_name FROM transfers
),
counts AS (SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS txn_count FROM dims GROUP BY ALL)
SELECT dimension, value, txn_count,
       CAST(txn_count AS DOUBLE) / SUM(txn_count) OVER (PARTITION BY dimension) AS share
FROM counts
"""

TYPE_LABELS = f"SELECT row_ord, {TYPE_LABEL} AS type_label FROM transfers"
PURPOSE_LABELS = f"SELECT row_ord, {PURPOSE_LABEL} AS purpose_label FROM transfers"
DAY_BUCKET = "SELECT row_ord, CAST(ts AS DATE) AS day FROM transfers"
BALANCES_AFTER = """
SELECT row_ord, CAST(sender_balance - amount AS DECIMAL(19,2)) AS sender_after,
       CAST(receiver_balance + amount AS DECIMAL(19,2)) AS receiver_after
FROM transfers
"""

NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?'"
BRANCH_COORDINATES = f"""
WITH b AS (
  SELECT DISTINCT branch FROM (SELECT sender_branch AS branch FROM transfers UNION ALL SELECT receiver_branch FROM transfers)
  WHERE branch IS NOT NULL
),
p AS (
  SELECT branch, string_split(branch, ', ') AS parts FROM b
),
v AS (
  SELECT branch, parts, len(parts) >= 2 AND regexp_full_match(parts[1], {NUMBER})
         AND regexp_full_match(parts[2], {NUMBER}) AS ok FROM p
)
SELECT branch, CASE WHEN ok THEN CAST(parts[1] AS DOUBLE) END AS lat,
       CASE WHEN ok THEN CAST(parts[2] AS DOUBLE) END AS lon
FROM v
"""


def _pick_list(kind: str) -> str:
    return f"""
SELECT {kind}, CAST(row_number() OVER (ORDER BY {kind}) - 1 AS BIGINT) AS position FROM (
  SELECT DISTINCT {kind} FROM (
    SELECT sender_{kind} AS {kind} FROM transfers UNION ALL SELECT receiver_{kind} FROM transfers)
  WHERE {kind} IS NOT NULL)
"""


DISTINCT_NAMES = _pick_list("name")
DISTINCT_PHONES = _pick_list("phone")
DISTINCT_ACCOUNTS = _pick_list("account")

DUPLICATE_TRANSFERS = f"""
SELECT CAST(MIN(row_ord) AS BIGINT) AS first_row_ord, CAST(MAX(row_ord) AS BIGINT) AS last_row_ord, txn_id,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM transfers GROUP BY {SOURCE_COLUMNS} HAVING COUNT(*) >= 2
"""


def _bad_branch(col: str) -> str:
    parts = f"string_split({col}, ', ')"
    return (
        f"({col} IS NULL OR len({parts}) < 2 OR NOT regexp_full_match({parts}[1], {NUMBER})"
        f" OR NOT regexp_full_match({parts}[2], {NUMBER}))"
    )


LEDGER_QUALITY_REPORT = f"""
WITH flags AS (
  SELECT ts IS NULL AS null_ts, amount IS NULL AS null_amount, purpose IS NULL AS null_purpose,
         sender_account IS NULL AS null_sender_account, receiver_account IS NULL AS null_receiver_account,
         sender_name IS NULL AS null_sender_name, receiver_name IS NULL AS null_receiver_name,
         (txn_type IS NULL OR txn_type NOT IN ('Debit', 'Credit')) AS unlabelled_type,
         {_bad_branch('sender_branch')} AS bad_sender_branch,
         {_bad_branch('receiver_branch')} AS bad_receiver_branch,
         COALESCE(sender_account = receiver_account, false) AS self_transfer,
         COALESCE(amount < 0, false) AS negative_amount
  FROM transfers
),
counts AS (
  SELECT COUNT(*) FILTER (WHERE null_ts) AS null_ts, COUNT(*) FILTER (WHERE null_amount) AS null_amount,
         COUNT(*) FILTER (WHERE null_purpose) AS null_purpose,
         COUNT(*) FILTER (WHERE null_sender_account) AS null_sender_account,
         COUNT(*) FILTER (WHERE null_receiver_account) AS null_receiver_account,
         COUNT(*) FILTER (WHERE null_sender_name) AS null_sender_name,
         COUNT(*) FILTER (WHERE null_receiver_name) AS null_receiver_name,
         COUNT(*) FILTER (WHERE unlabelled_type) AS unlabelled_type,
         COUNT(*) FILTER (WHERE bad_sender_branch) AS bad_sender_branch,
         COUNT(*) FILTER (WHERE bad_receiver_branch) AS bad_receiver_branch,
         COUNT(*) FILTER (WHERE self_transfer) AS self_transfer,
         COUNT(*) FILTER (WHERE negative_amount) AS negative_amount
  FROM flags
),
resent AS (
  SELECT COALESCE(SUM(n - 1), 0) AS resent FROM (SELECT COUNT(*) AS n FROM transfers GROUP BY {SOURCE_COLUMNS})
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  UNPIVOT (SELECT * FROM counts, resent) ON COLUMNS(*) INTO NAME "check" VALUE failing_rows)
"""

# Daily candles over the whole ledger, first and last in time order, then row order.
LEDGER_CANDLE_LEGS = """
WITH cl AS (
  SELECT row_ord, ts, 0 AS side, CAST(ts AS DATE) AS day, sender_account AS account, sender_name AS name, txn_type,
         sender_balance AS before, sender_balance - amount AS after, sender_balance AS hi, sender_balance - amount AS lo
  FROM transfers
  UNION ALL
  SELECT row_ord, ts, 1, CAST(ts AS DATE), receiver_account, receiver_name, txn_type,
         receiver_balance, receiver_balance + amount, receiver_balance + amount, receiver_balance
  FROM transfers
),
keyed AS (
  SELECT * FROM cl WHERE day IS NOT NULL AND account IS NOT NULL AND name IS NOT NULL AND txn_type IS NOT NULL
)
"""

LEDGER_DAILY_CANDLES = (
    LEDGER_CANDLE_LEGS
    + """SELECT CAST(side AS INTEGER) AS side, day, account, name, txn_type,
       CAST(arg_min(before, {'t': ts, 'o': row_ord}) AS DECIMAL(19,2)) AS open,
       CAST(MAX(hi) AS DECIMAL(19,2)) AS high, CAST(MIN(lo) AS DECIMAL(19,2)) AS low,
       CAST(arg_max(after, {'t': ts, 'o': row_ord}) AS DECIMAL(19,2)) AS close
FROM keyed GROUP BY side, day, account, name, txn_type"""
)

ARRIVAL_DAILY_CANDLES = (
    LEDGER_CANDLE_LEGS
    + """SELECT CAST(side AS INTEGER) AS side, day, account, name, txn_type,
       CAST(arg_min(before, row_ord) AS DECIMAL(19,2)) AS open,
       CAST(MAX(hi) AS DECIMAL(19,2)) AS high, CAST(MIN(lo) AS DECIMAL(19,2)) AS low,
       CAST(arg_max(after, row_ord) AS DECIMAL(19,2)) AS close
FROM keyed GROUP BY side, day, account, name, txn_type"""
)
