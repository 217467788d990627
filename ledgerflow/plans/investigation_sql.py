"""Expected results of the tracing jobs as plain SQL (DuckDB dialect), for small ledgers."""

MONEY_TRAIL = """
WITH RECURSIVE moves AS (
  SELECT * FROM transfers WHERE ts IS NOT NULL AND amount > 0
), trail AS (
  SELECT DISTINCT p.case_id, t.row_ord, t.receiver_account, t.ts, 1 AS hop
  FROM moves t JOIN watch_picks p
    ON p.value = CASE p.kind WHEN 'name' THEN t.sender_name WHEN 'phone' THEN t.sender_phone
                             WHEN 'account' THEN t.sender_account END
  UNION
  SELECT r.case_id, t.row_ord, t.receiver_account, t.ts, r.hop + 1
  FROM trail r JOIN moves t
    ON t.sender_account = r.receiver_account AND t.ts > r.ts AND t.ts <= r.ts + INTERVAL 24 HOUR
)
SELECT r.case_id, t.row_ord, min(r.hop) AS hop, t.sender_account, t.receiver_account, t.ts, t.amount
FROM trail r JOIN transfers t USING (row_ord)
GROUP BY ALL
"""

ROUND_TRIPS = """
WITH moves AS (
  SELECT row_ord, ts, amount, sender_account AS s, receiver_account AS r
  FROM transfers WHERE ts IS NOT NULL AND amount > 0 AND sender_account <> receiver_account
)
SELECT x.row_ord AS first_row_ord, y.row_ord AS second_row_ord, z.row_ord AS third_row_ord,
       x.s AS account_a, y.s AS account_b, z.s AS account_c, x.amount AS sent, z.amount AS returned
FROM moves x
JOIN moves y ON y.s = x.r AND y.ts > x.ts
JOIN moves z ON z.s = y.r AND z.r = x.s AND z.ts > y.ts AND z.ts <= x.ts + INTERVAL 7 DAY
WHERE y.r <> x.s
"""

BALANCE_BREAKS = """
WITH firsts AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (
    PARTITION BY txn_id, ts, amount, txn_type, purpose,
      sender_account, sender_name, sender_phone, sender_account_type, sender_branch, sender_balance,
      receiver_account, receiver_name, receiver_phone, receiver_account_type, receiver_branch, receiver_balance
    ORDER BY row_ord) = 1
), moves AS (
  SELECT * FROM firsts WHERE ts IS NOT NULL AND (sender_account = receiver_account) IS NOT TRUE
), steps AS (
  SELECT sender_account AS account, row_ord, ts, sender_balance AS balance, sender_balance - amount AS after FROM moves
  UNION ALL
  SELECT receiver_account, row_ord, ts, receiver_balance, receiver_balance + amount FROM moves
), paired AS (
  SELECT account, row_ord, lag(row_ord) OVER w AS previous_row_ord, lag(after) OVER w AS expected, balance
  FROM steps WHERE account IS NOT NULL WINDOW w AS (PARTITION BY account ORDER BY ts, row_ord)
)
SELECT * FROM paired WHERE expected <> balance
"""

PARTY_HISTORY = """
WITH legs AS (
  SELECT row_ord, 0 AS side, ts, sender_account AS account, sender_branch AS branch, sender_account_type AS kind FROM transfers
  UNION ALL
  SELECT row_ord, 1, ts, receiver_account, receiver_branch, receiver_account_type FROM transfers
), branches AS (
  SELECT account, ts, arg_max(branch, (row_ord, side)) AS branch FROM legs WHERE branch IS NOT NULL GROUP BY ALL
), kinds AS (
  SELECT account, ts, arg_max(kind, (row_ord, side)) AS kind FROM legs WHERE kind IS NOT NULL GROUP BY ALL
)
SELECT l.row_ord, l.side, l.account, b.branch AS known_branch, k.kind AS known_account_type
FROM legs l
ASOF LEFT JOIN branches b ON l.account = b.account AND l.ts > b.ts
ASOF LEFT JOIN kinds k ON l.account = k.account AND l.ts > k.ts
"""

PASS_THROUGH_ACCOUNTS = """
WITH moves AS (
  SELECT * FROM transfers WHERE ts IS NOT NULL AND amount > 0 AND (sender_account = receiver_account) IS NOT TRUE
), daily AS (
  SELECT account, day, sum(sent) AS sent, sum(received) AS received FROM (
    SELECT sender_account AS account, ts::DATE AS day, amount AS sent, 0 AS received FROM moves
    UNION ALL SELECT receiver_account, ts::DATE, 0, amount FROM moves)
  WHERE account IS NOT NULL GROUP BY ALL
)
SELECT account, sum(received) AS total_received, sum(least(sent, received)) AS passed_on,
       sum(least(sent, received))::DOUBLE / sum(received)::DOUBLE AS share
FROM daily GROUP BY account HAVING sum(received) > 0
"""

ACCOUNT_SESSIONS = """
WITH activity AS (
  SELECT sender_account AS account, ts, amount FROM transfers WHERE ts IS NOT NULL
  UNION ALL
  SELECT receiver_account, ts, amount FROM transfers
  WHERE ts IS NOT NULL AND (sender_account = receiver_account) IS NOT TRUE
), marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY account ORDER BY ts) + INTERVAL 24 HOUR, false)::INT AS opens
  FROM activity WHERE account IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY account ORDER BY ts) AS number FROM marked
)
SELECT account, min(ts) AS started, max(ts) AS ended, count(*) AS transfers, coalesce(sum(amount), 0) AS amount
FROM numbered GROUP BY account, number
"""

ACCOUNT_RISK_REPORT = f"""
WITH trips AS ({ROUND_TRIPS}), passed AS ({PASS_THROUGH_ACCOUNTS}), sides AS (
  SELECT row_ord, ts::DATE AS day, amount, unnest(list_distinct([sender_account, receiver_account])) AS account FROM transfers
), daily AS (
  SELECT account, day, count(*) AS transfers, coalesce(sum(amount), 0) AS amount
  FROM sides WHERE day IS NOT NULL AND account IS NOT NULL GROUP BY ALL
), baselines AS (
  SELECT *, least(30, day - min(day) OVER (PARTITION BY account)) AS days,
         coalesce(sum(transfers) OVER w, 0) AS past_transfers, coalesce(sum(amount) OVER w, 0) AS past_amount
  FROM daily WINDOW w AS (PARTITION BY account ORDER BY day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), bursts AS (
  SELECT account, count(*) AS n FROM baselines
  WHERE days > 0 AND transfers >= 3 AND (transfers * days > 3 * past_transfers OR amount * days > 3 * past_amount)
  GROUP BY account
), sent AS (
  SELECT sender_account AS account, receiver_account AS other, sum(amount) AS amount
  FROM transfers WHERE amount > 0 AND sender_account IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT account, coalesce(max(amount) FILTER (other IS NOT NULL), 0)::DOUBLE / sum(amount)::DOUBLE AS top1_share
  FROM sent GROUP BY account
), looped AS (
  SELECT unnest([account_a, account_b, account_c]) AS account FROM trips
), loops AS (
  SELECT account, count(*) AS n FROM looped GROUP BY account
)
SELECT a.account, coalesce(b.n, 0) AS burst_days, s.top1_share, p.share AS passed_on_share, coalesce(l.n, 0) AS round_trips
FROM (SELECT DISTINCT account FROM sides WHERE account IS NOT NULL) a
LEFT JOIN bursts b USING (account) LEFT JOIN shares s USING (account) LEFT JOIN passed p USING (account) LEFT JOIN loops l USING (account)
"""
