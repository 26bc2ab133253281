"""Data access for the source database, the topic, the ledger and the lake layers."""
