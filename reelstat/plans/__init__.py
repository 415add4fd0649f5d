"""Query plans: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the parquet tables ``ratings``, ``movies``,
``rating_lines`` and ``movie_lines``. Stages that several queries share (the
valid ratings in compact form, the hold-out split, the resamples, the fitted
model) are written once per workspace and read back by later queries.
"""
