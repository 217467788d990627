"""Expected-result SQL (DuckDB dialect) for the whole-ledger graph jobs in ``graphs``."""

LEDGER_GRAPH = """
WITH named AS (SELECT * FROM transfers WHERE sender_name IS NOT NULL AND receiver_name IS NOT NULL),
edges AS (
  SELECT DISTINCT least(sender_name, receiver_name) AS name_a, greatest(sender_name, receiver_name) AS name_b
  FROM named
),
nodes AS (
  SELECT DISTINCT name FROM (SELECT sender_name AS name FROM transfers UNION ALL SELECT receiver_name FROM transfers)
  WHERE name IS NOT NULL
),
adj AS (
  SELECT name_a AS src, name_b AS dst FROM edges WHERE name_a <> name_b
  UNION ALL SELECT name_b, name_a FROM edges WHERE name_a <> name_b
)
"""

LEDGER_NAME_GRAPH = LEDGER_GRAPH + "SELECT name_a, name_b FROM edges"

LEDGER_NEIGHBOURHOOD = (
    LEDGER_GRAPH
    + """,
roots AS (
  SELECT DISTINCT p.value AS root FROM watch_picks p JOIN nodes n ON n.name = p.value
  WHERE p.kind = 'name' AND p.value IS NOT NULL
),
hop1 AS (SELECT DISTINCT r.root, a.dst AS node FROM roots r JOIN adj a ON a.src = r.root),
hops AS (
  SELECT root, root AS node, 0 AS hop FROM roots
  UNION ALL SELECT root, node, 1 FROM hop1
  UNION ALL SELECT h.root, a.dst, 2 FROM hop1 h JOIN adj a ON a.src = h.node
)
SELECT root, node, CAST(MIN(hop) AS INTEGER) AS hop FROM hops GROUP BY root, node"""
)


def _induced(chosen: str) -> str:
    return (
        LEDGER_GRAPH
        + f""",
chosen AS ({chosen})
SELECT 'node' AS item, name AS name_a, CAST(NULL AS VARCHAR) AS name_b FROM chosen
UNION ALL
SELECT 'edge', e.name_a, e.name_b FROM edges e
WHERE e.name_a IN (SELECT name FROM chosen) AND e.name_b IN (SELECT name FROM chosen)"""
    )


GRAPH_FILTER_BY_NODE = _induced(
    "SELECT name FROM nodes WHERE name IN ('Ilsa Marrowind', 'Tobin Quellard', 'Zoë Farrowgate', 'Quennel Drossway')"
)
GRAPH_FILTER_BY_EDGE = _induced(
    """SELECT DISTINCT name FROM (
    SELECT name_a AS name FROM edges WHERE name_a IN ('Brenmoor Payroll Services')
    UNION ALL SELECT name_b FROM edges WHERE name_a IN ('Brenmoor Payroll Services'))"""
)
