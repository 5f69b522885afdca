"""cohortlens: outcome modelling and cohort comparison over large event tables.

The library is a set of plain functions over Spark DataFrames. Loading, labelling,
cohort flagging, feature encoding, splitting, model fitting, evaluation and the
comparison of two cohorts' models are all expressed with the DataFrame API and
MLlib, so Catalyst plans them and the cluster runs them.

Subpackages:

- ``sources``: readers for the shot tables, raw season CSV files and the roster.
- ``functions``: column expressions (labels, dates, CSV field handling).
- ``operators``: DataFrame-to-DataFrame building blocks (cohorts, counts,
  features, sampling, models, metrics, comparisons, curation, approximations).
- ``plans``: the study's named queries, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingest, curation and counts.
"""

__version__ = "0.1.0"
