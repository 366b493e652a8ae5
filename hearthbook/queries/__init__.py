"""Every job as a function of a session and a folder of input tables (see ``sources.inputs``).

The inputs are never changed. A query that stores anything gets a new warehouse in the cluster's shared
folder; to work on a lasting one, call the job in ``plans`` or ``streaming`` directly.

Beside each module, a ``_sql`` module states the same results as DuckDB SQL, and the tests compare the two.
"""
