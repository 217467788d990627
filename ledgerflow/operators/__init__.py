"""DataFrame-to-DataFrame operators over the typed ledger and case selections."""
