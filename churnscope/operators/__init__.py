"""DataFrame -> DataFrame building blocks of the churn study.

Operators are lazy: none caches, collects or writes. Compose them with
``DataFrame.transform`` or call them directly; plans in ``churnscope.plans``
wire them to tables and sinks.
"""
