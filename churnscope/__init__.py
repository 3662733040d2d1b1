"""churnscope: churn analytics for subscription activity logs on Apache Spark.

The library cleans a raw activity log, labels the users who cancelled, compares
churned and retained cohorts, builds one feature row per user, and trains,
tunes, evaluates, saves and applies churn classifiers. Every step is a lazy
DataFrame transform or an MLlib pipeline, so the work stays distributed from
the source scan to the sink.

Layout:
    config      the churn rule, page vocabulary and code tables
    session     session defaults and the shared work folder
    sources     declared schemas, readers and writers
    functions   column expressions (codes, names, times, hashes)
    operators   DataFrame -> DataFrame building blocks
    ml          label, features, splits, metrics, tuning, model storage
    plans       ready-to-run reports and jobs over a folder of tables
    streaming   Structured Streaming versions of the ingest and the reports
"""

__version__ = "0.1.0"
