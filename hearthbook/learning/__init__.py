"""Models trained on users' manual ledger entries.

There are millions of payees and households, so each model is a table that Spark fits with aggregations
and applies with joins. It scales with the data and never has to fit on a single machine.
"""
