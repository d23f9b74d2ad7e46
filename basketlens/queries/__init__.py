"""Single-call entry points for each result, of the form ``query(spark, data_dir)``.

A query reads the Parquet inputs in ``data_dir``, runs all upstream steps with the default rules,
and writes its tables to a scratch folder. For custom rules or a persistent output folder, use the
jobs in :mod:`basketlens.plans` with a :class:`basketlens.Config`.

Except in training queries, brand amplitudes and family scores come from the buyers' ratings.
"""
