"""Distributed analytics over money-transfer ledgers, written on the Spark DataFrame API.

The package turns a ledger of sender-to-receiver transfers into the data behind an
investigation dashboard: party selection, headline figures, category shares,
per-account summaries, daily balance candles, cash-flow links, geographic flows and
counterparty graphs. Every operator is a lazy function from DataFrames to a DataFrame.
"""

__all__ = ["schema", "session"]
