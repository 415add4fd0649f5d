"""reelstat: rating analytics and additive-effect rating models on Spark DataFrames.

The package loads rating logs and movie catalogues, cleans and splits them
reproducibly, profiles ratings, fits regularized additive-effect and per-user
preference models, tunes their regularization with distributed sweeps and
measures their error on held-out data. Everything runs as Spark DataFrame jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
