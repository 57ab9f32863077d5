"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Operators that need a global statistic (a quantile, mean or count) compute it eagerly and therefore
scan their input more than once. Pass expensive inputs through ``itemgauge.scratch.materialize``
first.
"""
