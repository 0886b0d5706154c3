"""DataFrame-to-DataFrame transformations.

Output locations are set by ``recordflow.jobs``, not by operators. Operators that reuse an intermediate result
materialize it eagerly in the shared scratch directory managed by ``recordflow.sources.workspace``.
"""
