"""Expected-result SQL (DuckDB dialect) for the per-case jobs in ``cases``.

Each constant states one job's result directly over the tables ``transfers`` and
``watch_picks``; the test suite runs it in DuckDB and compares it with the Spark job.
Exact arithmetic is used throughout, so results must match value for value.
"""

# The selection bag: one row per case, matching pick kind and transfer.
SELECTION = """
WITH picks AS (
  SELECT DISTINCT case_id, kind, value,
         CASE kind WHEN 'name' THEN 0 WHEN 'phone' THEN 1 ELSE 2 END AS k
  FROM watch_picks
  WHERE value IS NOT NULL AND kind IN ('name', 'phone', 'account')
),
active AS (SELECT DISTINCT case_id FROM picks),
matches AS (
  SELECT DISTINCT p.case_id, p.kind, p.k, t.row_ord
  FROM transfers t JOIN picks p ON
       (p.kind = 'name' AND (t.sender_name = p.value OR t.receiver_name = p.value))
    OR (p.kind = 'phone' AND (t.sender_phone = p.value OR t.receiver_phone = p.value))
    OR (p.kind = 'account' AND (t.sender_account = p.value OR t.receiver_account = p.value))
),
sel AS (
  SELECT m.case_id, m.kind AS match_kind,
         CAST(m.k AS BIGINT) * 1152921504606846976 + m.row_ord AS sel_ord, t.*
  FROM matches m JOIN transfers t USING (row_ord)
),
involved AS (
  SELECT DISTINCT case_id, account FROM (
    SELECT case_id, sender_account AS account FROM sel
    UNION ALL SELECT case_id, receiver_account FROM sel)
)
"""

SELECT_TRANSACTIONS = SELECTION + "SELECT case_id, match_kind, sel_ord, row_ord FROM sel"

SELECT_TRANSACTIONS_DISTINCT = SELECTION + "SELECT DISTINCT case_id, row_ord, row_ord AS sel_ord FROM sel"

FILTER_BY_NAME = SELECTION + "SELECT DISTINCT case_id, row_ord FROM sel WHERE match_kind = 'name'"
FILTER_BY_PHONE = SELECTION + "SELECT DISTINCT case_id, row_ord FROM sel WHERE match_kind = 'phone'"
FILTER_BY_ACCOUNT = SELECTION + "SELECT DISTINCT case_id, row_ord FROM sel WHERE match_kind = 'account'"

INVOLVED_ACCOUNTS = SELECTION + "SELECT case_id, account FROM involved"

# Whole-ledger per-account figures, appended to SELECTION by the summary queries.
ACCOUNT_FIGURES = """,
legs AS (
  SELECT sender_account AS account, 0 AS side, row_ord, amount, sender_name AS name,
         sender_account_type AS account_type, receiver_branch AS cp_branch FROM transfers
  UNION ALL
  SELECT receiver_account, 1, row_ord, amount, receiver_name, receiver_account_type, sender_branch
  FROM transfers
),
totals AS (
  SELECT account,
         CAST(COALESCE(SUM(amount) FILTER (WHERE side = 0), 0) AS DECIMAL(28,2)) AS total_sent,
         CAST(COALESCE(SUM(amount) FILTER (WHERE side = 1), 0) AS DECIMAL(28,2)) AS total_received,
         CAST(COUNT(*) FILTER (WHERE side = 0) AS BIGINT) AS count_sent,
         CAST(COUNT(*) FILTER (WHERE side = 1) AS BIGINT) AS count_received
  FROM legs WHERE account IS NOT NULL GROUP BY account
),
first_sent AS (
  SELECT account, arg_min_null(name, row_ord) AS name, arg_min_null(account_type, row_ord) AS account_type
  FROM legs WHERE account IS NOT NULL AND side = 0 GROUP BY account
),
first_received AS (
  SELECT account, arg_min_null(name, row_ord) AS name, arg_min_null(account_type, row_ord) AS account_type
  FROM legs WHERE account IS NOT NULL AND side = 1 GROUP BY account
),
profile AS (
  SELECT t.account,
         CASE WHEN s.account IS NOT NULL THEN s.name ELSE r.name END AS name,
         CASE WHEN s.account IS NOT NULL THEN s.account_type ELSE r.account_type END AS account_type
  FROM totals t LEFT JOIN first_sent s USING (account) LEFT JOIN first_received r USING (account)
),
branch_amounts AS (
  SELECT account, side, cp_branch AS branch, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
  FROM legs WHERE account IS NOT NULL AND cp_branch IS NOT NULL GROUP BY ALL
),
branch_maps AS (
  SELECT account, side, MAP(list(branch ORDER BY branch), list(amount ORDER BY branch)) AS m,
         '{' || string_agg('''' || branch || ''': ' || CAST(amount AS VARCHAR), ', ' ORDER BY branch) || '}' AS txt
  FROM branch_amounts GROUP BY account, side
),
summary AS (
  SELECT t.account, p.name, p.account_type, t.total_sent, t.total_received, t.count_received, t.count_sent,
         CASE WHEN t.count_sent > 0 THEN COALESCE(s.m, MAP(CAST([] AS VARCHAR[]), CAST([] AS DECIMAL(28,2)[]))) END
           AS sent_by_branch,
         CASE WHEN t.count_received > 0 THEN COALESCE(r.m, MAP(CAST([] AS VARCHAR[]), CAST([] AS DECIMAL(28,2)[]))) END
           AS received_by_branch,
         CASE WHEN t.count_sent > 0 THEN COALESCE(s.txt, '{}') ELSE '-' END AS sent_text,
         CASE WHEN t.count_received > 0 THEN COALESCE(r.txt, '{}') ELSE '-' END AS received_text
  FROM totals t JOIN profile p USING (account)
  LEFT JOIN branch_maps s ON s.account = t.account AND s.side = 0
  LEFT JOIN branch_maps r ON r.account = t.account AND r.side = 1
),
case_summary AS (
  SELECT i.case_id, i.account,
         CASE WHEN s.account IS NULL THEN 'Unknown' ELSE s.name END AS name,
         CASE WHEN s.account IS NULL THEN 'Unknown' ELSE s.account_type END AS account_type,
         COALESCE(s.total_sent, 0) AS total_sent, COALESCE(s.total_received, 0) AS total_received,
         COALESCE(s.count_received, 0) AS count_received, COALESCE(s.count_sent, 0) AS count_sent,
         s.sent_by_branch, s.received_by_branch,
         COALESCE(s.sent_text, '-') AS sent_text, COALESCE(s.received_text, '-') AS received_text
  FROM involved i LEFT JOIN summary s ON s.account = i.account
)
"""

ACCOUNT_PROFILE = SELECTION + ACCOUNT_FIGURES + "SELECT case_id, account, name, account_type FROM case_summary"

ACCOUNT_SUMMARY = (
    SELECTION
    + ACCOUNT_FIGURES
    + """SELECT case_id, account, name, account_type,
       CAST(total_sent AS DECIMAL(28,2)) AS total_sent, CAST(total_received AS DECIMAL(28,2)) AS total_received,
       CAST(count_received AS BIGINT) AS count_received, CAST(count_sent AS BIGINT) AS count_sent,
       sent_by_branch, received_by_branch
FROM case_summary"""
)

SUMMARY_LABELS = (
    SELECTION
    + ACCOUNT_FIGURES
    + """SELECT case_id, account,
       '💸 ' || CAST(CAST(total_sent AS DECIMAL(28,2)) AS VARCHAR) AS total_sent_label,
       '💰 ' || CAST(CAST(total_received AS DECIMAL(28,2)) AS VARCHAR) AS total_received_label,
       '📥 ' || CAST(count_received AS VARCHAR) AS count_received_label,
       '📤 ' || CAST(count_sent AS VARCHAR) AS count_sent_label
FROM case_summary"""
)

BRANCH_MAP_TEXT = SELECTION + ACCOUNT_FIGURES + "SELECT case_id, account, sent_text, received_text FROM case_summary"

ACCOUNT_SUMMARY_DISPLAY = (
    SELECTION
    + ACCOUNT_FIGURES
    + """SELECT case_id, account, name, account_type,
       '💸 ' || CAST(CAST(total_sent AS DECIMAL(28,2)) AS VARCHAR) AS total_sent,
       '💰 ' || CAST(CAST(total_received AS DECIMAL(28,2)) AS VARCHAR) AS total_received,
       '📥 ' || CAST(count_received AS VARCHAR) AS count_received,
       '📤 ' || CAST(count_sent AS VARCHAR) AS count_sent,
       sent_text AS sent_by_branch, received_text AS received_by_branch
FROM case_summary"""
)

CASE_FIGURES = (
    SELECTION
    + """,
counts AS (SELECT case_id, COUNT(*) AS n, SUM(amount) AS total FROM sel GROUP BY case_id),
accounts AS (SELECT case_id, COUNT(*) AS n FROM involved GROUP BY case_id)
SELECT a.case_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS txn_count,
       CAST(COALESCE(c.total, 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS involved_accounts
FROM active a LEFT JOIN counts c USING (case_id) LEFT JOIN accounts i USING (case_id)"""
)

KPI_TRANSACTION_COUNT = f"SELECT case_id, txn_count FROM ({CASE_FIGURES})"
KPI_TOTAL_AMOUNT = f"SELECT case_id, total_amount FROM ({CASE_FIGURES})"
KPI_INVOLVED_ACCOUNTS = f"SELECT case_id, involved_accounts FROM ({CASE_FIGURES})"

CATEGORY_DISTRIBUTION = (
    SELECTION
    + """,
dims AS (
  SELECT case_id, 'purpose' AS dimension, purpose AS value FROM sel
  UNION ALL SELECT case_id, 'txn_type', txn_type FROM sel
  UNION ALL SELECT case_id, 'sender_name', sender_name FROM sel
  UNION ALL SELECT case_id, 'receiver_name', receiver_name FROM sel
),
counts AS (SELECT case_id, dimension, value, CAST(COUNT(*) AS BIGINT) AS txn_count FROM dims GROUP BY ALL)
SELECT case_id, dimension, value, txn_count,
       CAST(txn_count AS DOUBLE) / SUM(txn_count) OVER (PARTITION BY case_id, dimension) AS share
FROM counts"""
)

# Display labels shared by the detail list and the per-row label jobs.
TYPE_LABEL = """CASE WHEN txn_type = 'Debit' THEN '🔴 Debit' WHEN txn_type = 'Credit' THEN '🟢 Credit'
  ELSE txn_type END"""
PURPOSE_LABEL = """CASE WHEN contains(purpose, 'Salary') THEN '💼 ' || purpose
  WHEN contains(purpose, 'Refund') THEN '💸 ' || purpose
  WHEN contains(purpose, 'Purchase') THEN '🛒 ' || purpose
  WHEN contains(purpose, 'Payment') THEN '💳 ' || purpose
  WHEN contains(purpose, 'Transfer') THEN '💰 ' || purpose
  WHEN contains(purpose, 'Gift') THEN '🎁 ' || purpose
  ELSE purpose END"""

TRANSACTION_DETAILS = (
    SELECTION
    + f"""SELECT case_id, sel_ord, txn_id, sender_account, sender_name, receiver_account, receiver_name,
       amount, ts, {TYPE_LABEL} AS type_label, {PURPOSE_LABEL} AS purpose_label
FROM sel"""
)

# Candle legs of the selection: side 0 from the sender's balances, side 1 the receiver's.
CANDLE_LEGS = """,
cl AS (
  SELECT case_id, sel_ord, ts, 0 AS side, CAST(ts AS DATE) AS day, sender_account AS account,
         sender_name AS name, txn_type, sender_balance AS before, sender_balance - amount AS after,
         sender_balance AS hi, sender_balance - amount AS lo
  FROM sel
  UNION ALL
  SELECT case_id, sel_ord, ts, 1, CAST(ts AS DATE), receiver_account, receiver_name, txn_type,
         receiver_balance, receiver_balance + amount, receiver_balance + amount, receiver_balance
  FROM sel
),
keyed AS (
  SELECT * FROM cl
  WHERE day IS NOT NULL AND account IS NOT NULL AND name IS NOT NULL AND txn_type IS NOT NULL
),
candles AS (
  SELECT case_id, CAST(side AS INTEGER) AS side, day, account, name, txn_type,
         CAST(arg_min(before, sel_ord) AS DECIMAL(19,2)) AS open,
         CAST(MAX(hi) AS DECIMAL(19,2)) AS high, CAST(MIN(lo) AS DECIMAL(19,2)) AS low,
         CAST(arg_max(after, sel_ord) AS DECIMAL(19,2)) AS close
  FROM keyed GROUP BY case_id, side, day, account, name, txn_type
),
timed AS (
  SELECT case_id, CAST(side AS INTEGER) AS side, day, account, name, txn_type,
         CAST(arg_min(before, {'t': ts, 'o': sel_ord}) AS DECIMAL(19,2)) AS open,
         CAST(MAX(hi) AS DECIMAL(19,2)) AS high, CAST(MIN(lo) AS DECIMAL(19,2)) AS low,
         CAST(arg_max(after, {'t': ts, 'o': sel_ord}) AS DECIMAL(19,2)) AS close
  FROM keyed GROUP BY case_id, side, day, account, name, txn_type
),
senders AS (SELECT DISTINCT case_id, sender_account AS account FROM sel WHERE sender_account IS NOT NULL),
charted AS (SELECT c.* FROM candles c SEMI JOIN senders s USING (case_id, account)),
titles AS (
  SELECT s.case_id, s.account, t.title FROM senders s LEFT JOIN (
    SELECT case_id, account, arg_min(name, {'s': side, 'd': day, 'n': name, 't': txn_type}) AS title
    FROM charted GROUP BY case_id, account) t USING (case_id, account)
),
series AS (
  SELECT case_id, side, day, account, name, txn_type,
         CASE txn_type WHEN 'Credit' THEN 'Sent Transactions' ELSE 'Received Transactions' END AS series,
         open, high, low, close
  FROM charted WHERE txn_type IN ('Credit', 'Debit')
)
"""

CANDLES_SENDER = (
    SELECTION + CANDLE_LEGS
    + "SELECT case_id, day, account, name, txn_type, open, high, low, close FROM candles WHERE side = 0"
)
CANDLES_RECEIVER = (
    SELECTION + CANDLE_LEGS
    + "SELECT case_id, day, account, name, txn_type, open, high, low, close FROM candles WHERE side = 1"
)
CANDLES_ALL = SELECTION + CANDLE_LEGS + "SELECT * FROM candles"
CANDLES_BY_TIME = SELECTION + CANDLE_LEGS + "SELECT * FROM timed"
TIMELINE_ACCOUNTS = SELECTION + CANDLE_LEGS + "SELECT * FROM charted"
TIMELINE_TITLES = SELECTION + CANDLE_LEGS + "SELECT * FROM titles"
TIMELINE_SERIES = SELECTION + CANDLE_LEGS + "SELECT * FROM series"
CASE_TIMELINE_CHARTS = (
    SELECTION + CANDLE_LEGS
    + """SELECT s.case_id, s.side, s.day, s.account, s.name, s.txn_type, s.series, t.title,
       s.open, s.high, s.low, s.close
FROM series s LEFT JOIN titles t USING (case_id, account)"""
)

# Flow diagram, map and name graph of the selection.
NAMES = """,
named AS (SELECT * FROM sel WHERE sender_name IS NOT NULL AND receiver_name IS NOT NULL),
names AS (
  SELECT DISTINCT case_id, name FROM (
    SELECT case_id, sender_name AS name FROM sel UNION ALL SELECT case_id, receiver_name FROM sel)
  WHERE name IS NOT NULL
),
nodes AS (
  SELECT case_id, name, CAST(row_number() OVER (PARTITION BY case_id ORDER BY name) - 1 AS BIGINT) AS node_index
  FROM names
),
links AS (
  SELECT n.case_id, n.sel_ord, s.node_index AS source, r.node_index AS target, n.amount AS value,
         n.sender_name, n.receiver_name
  FROM named n
  JOIN nodes s ON s.case_id = n.case_id AND s.name = n.sender_name
  JOIN nodes r ON r.case_id = n.case_id AND r.name = n.receiver_name
),
name_legs AS (
  SELECT case_id, sel_ord, 0 AS side, sender_name AS name, sender_branch AS branch FROM sel
  UNION ALL SELECT case_id, sel_ord, 1, receiver_name, receiver_branch FROM sel
),
positions AS (
  SELECT case_id, name, branch,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+(\\.[0-9]+)?')
                   AND regexp_full_match(parts[2], '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(parts[1] AS DOUBLE) END AS lat,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+(\\.[0-9]+)?')
                   AND regexp_full_match(parts[2], '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(parts[2] AS DOUBLE) END AS lon
  FROM (
    SELECT case_id, name, branch, string_split(branch, ', ') AS parts FROM (
      SELECT case_id, name, arg_min_null(branch, {'o': sel_ord, 's': side}) AS branch
      FROM name_legs WHERE name IS NOT NULL GROUP BY case_id, name))
),
edges AS (
  SELECT case_id, sender_name, receiver_name, arg_max_null(amount, sel_ord) AS amount
  FROM named GROUP BY case_id, sender_name, receiver_name
),
segments AS (
  SELECT e.case_id, e.sender_name, e.receiver_name, e.amount,
         s.lat AS from_lat, s.lon AS from_lon, r.lat AS to_lat, r.lon AS to_lon
  FROM edges e
  LEFT JOIN positions s ON s.case_id = e.case_id AND s.name = e.sender_name
  LEFT JOIN positions r ON r.case_id = e.case_id AND r.name = e.receiver_name
),
widths AS (
  SELECT *, CASE WHEN amount > -1000 THEN ln(1 + CAST(amount AS DOUBLE) / 1000) END AS width FROM segments
),
geometry AS (
  SELECT *, to_lon - from_lon AS vx, to_lat - from_lat AS vy, 0.2 * width AS l,
         sqrt((to_lon - from_lon) ^ 2 + (to_lat - from_lat) ^ 2) AS norm
  FROM widths
),
layers AS (
  SELECT case_id, sender_name, receiver_name, amount, from_lat, from_lon, to_lat, to_lon, width,
         CASE WHEN from_lat IS NOT NULL AND from_lon IS NOT NULL AND to_lat IS NOT NULL AND to_lon IS NOT NULL
                   AND width IS NOT NULL AND norm > 0 THEN [
           {'lat': (to_lat - l * vy / norm) - 0.05 * l * vx, 'lon': (to_lon - l * vx / norm) - 0.05 * l * (-vy)},
           {'lat': (to_lat - l * vy / norm) + 0.05 * l * vx, 'lon': (to_lon - l * vx / norm) + 0.05 * l * (-vy)},
           {'lat': to_lat, 'lon': to_lon},
           {'lat': (to_lat - l * vy / norm) - 0.05 * l * vx, 'lon': (to_lon - l * vx / norm) - 0.05 * l * (-vy)}]
         END AS ring,
         sender_name || ' -> ' || receiver_name || ': $' || CAST(amount AS VARCHAR) AS label
  FROM geometry
),
graph_edges AS (
  SELECT DISTINCT case_id, least(sender_name, receiver_name) AS name_a, greatest(sender_name, receiver_name) AS name_b
  FROM named
)
"""

FLOW_NODES = SELECTION + NAMES + "SELECT case_id, name, node_index FROM nodes"
FLOW_LINKS = SELECTION + NAMES + "SELECT case_id, sel_ord, source, target, value FROM links"
FLOW_LINKS_AGGREGATED = (
    SELECTION + NAMES
    + """SELECT case_id, source, target, CAST(COALESCE(SUM(value), 0) AS DECIMAL(28,2)) AS value,
       CAST(COUNT(*) AS BIGINT) AS links
FROM links GROUP BY case_id, source, target"""
)
GEO_NODE_POSITIONS = SELECTION + NAMES + "SELECT case_id, name, branch, lat, lon FROM positions"
GEO_EDGES = SELECTION + NAMES + "SELECT case_id, sender_name, receiver_name, amount FROM edges"
GEO_EDGES_SUMMED = (
    SELECTION + NAMES
    + """SELECT case_id, sender_name, receiver_name, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(COUNT(*) AS BIGINT) AS transfers
FROM named GROUP BY case_id, sender_name, receiver_name"""
)
GEO_FLOW_SEGMENTS = SELECTION + NAMES + "SELECT * FROM segments"
GEO_ROLE_MARKERS = (
    SELECTION + NAMES
    + """SELECT r.case_id, r.name, r.role, p.lat, p.lon FROM (
  SELECT DISTINCT case_id, name, CASE side WHEN 0 THEN 'sender' ELSE 'receiver' END AS role
  FROM name_legs WHERE name IS NOT NULL) r
LEFT JOIN positions p USING (case_id, name)"""
)
EDGE_WIDTHS = SELECTION + NAMES + "SELECT case_id, sender_name, receiver_name, width FROM layers"
EDGE_ARROWHEADS = SELECTION + NAMES + "SELECT case_id, sender_name, receiver_name, ring FROM layers"
EDGE_LABELS = SELECTION + NAMES + "SELECT case_id, sender_name, receiver_name, label FROM layers"
GEO_MAP_LAYERS = SELECTION + NAMES + "SELECT * FROM layers"
GRAPH_NODES = SELECTION + NAMES + "SELECT case_id, name FROM names"
GRAPH_EDGES = SELECTION + NAMES + "SELECT case_id, name_a, name_b FROM graph_edges"
GRAPH_EXPORT = (
    SELECTION + NAMES
    + """SELECT case_id, 'node' AS item, name AS id, name AS label, CAST(NULL AS VARCHAR) AS src,
       CAST(NULL AS VARCHAR) AS dst, CAST(NULL AS INTEGER) AS width FROM names
UNION ALL
SELECT case_id, 'edge', NULL, NULL, name_a, name_b, 1 FROM graph_edges"""
)

# Two-hop neighbourhoods of each case's picked names inside the case's graph.
ROOTED = """,
adj AS (
  SELECT case_id, name_a AS src, name_b AS dst FROM graph_edges WHERE name_a <> name_b
  UNION ALL SELECT case_id, name_b, name_a FROM graph_edges WHERE name_a <> name_b
),
roots AS (
  SELECT DISTINCT p.case_id, p.value AS root FROM picks p JOIN names n ON n.case_id = p.case_id AND n.name = p.value
  WHERE p.kind = 'name'
),
hop1 AS (SELECT DISTINCT r.case_id, r.root, a.dst AS node FROM roots r JOIN adj a ON a.case_id = r.case_id AND a.src = r.root),
hops AS (
  SELECT case_id, root, root AS node, 0 AS hop FROM roots
  UNION ALL SELECT case_id, root, node, 1 FROM hop1
  UNION ALL SELECT h.case_id, h.root, a.dst, 2 FROM hop1 h JOIN adj a ON a.case_id = h.case_id AND a.src = h.node
)
"""

GRAPH_NEIGHBOURHOOD = (
    SELECTION + NAMES + ROOTED
    + "SELECT case_id, root, node, CAST(MIN(hop) AS INTEGER) AS hop FROM hops GROUP BY case_id, root, node"
)
GRAPH_SUBGRAPH = (
    SELECTION + NAMES + ROOTED
    + """SELECT case_id, 'node' AS item, root AS name_a, CAST(NULL AS VARCHAR) AS name_b FROM roots
UNION ALL
SELECT e.case_id, 'edge', e.name_a, e.name_b FROM graph_edges e
JOIN roots a ON a.case_id = e.case_id AND a.root = e.name_a
JOIN roots b ON b.case_id = e.case_id AND b.root = e.name_b"""
)

UNMATCHED_PICKS = """
SELECT p.pick_id, p.case_id, p.kind, p.value,
       CASE WHEN p.value IS NULL THEN 'null_value' ELSE 'no_match' END AS reason
FROM watch_picks p
WHERE p.value IS NULL OR NOT EXISTS (
  SELECT 1 FROM transfers t WHERE
       (p.kind = 'name' AND (t.sender_name = p.value OR t.receiver_name = p.value))
    OR (p.kind = 'phone' AND (t.sender_phone = p.value OR t.receiver_phone = p.value))
    OR (p.kind = 'account' AND (t.sender_account = p.value OR t.receiver_account = p.value)))
"""

LEDGER_ACCOUNT_SUMMARY = (
    SELECTION
    + ACCOUNT_FIGURES
    + """SELECT account, name, account_type, total_sent, total_received, count_received, count_sent,
       sent_by_branch, received_by_branch
FROM summary"""
)

CASE_OVERLAP = f"""
WITH items AS (
  SELECT case_id, 'row' AS kind, CAST(row_ord AS VARCHAR) AS item FROM ({SELECT_TRANSACTIONS_DISTINCT})
  UNION
  SELECT case_id, 'account', account FROM ({INVOLVED_ACCOUNTS}) WHERE account IS NOT NULL
)
SELECT a.case_id AS case_a, b.case_id AS case_b,
  count(*) FILTER (a.kind = 'row') AS shared_transfers,
  count(*) FILTER (a.kind = 'account') AS shared_accounts
FROM items a JOIN items b ON a.kind = b.kind AND a.item = b.item AND a.case_id < b.case_id
GROUP BY ALL
"""
