"""Streaming versions of the batch jobs, built from the same operators.

Each ``start_*`` function returns a running query that resumes from its ``checkpoint`` directory. With ``catch_up``, it
processes the available data and then stops, which suits scheduled runs.

Late data is never dropped, so there are no watermarks. State is kept in tables instead of the state store: tables can
be queried, are pruned by date, and allow a hot key to be processed by multiple tasks.
"""
