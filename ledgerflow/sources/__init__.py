"""Readers for the ledger, the case picks and uploaded workbooks."""
