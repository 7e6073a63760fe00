"""presslab: article, text, table, stream and graph analytics on Spark DataFrames.

Modules:

* ``functions`` -- column expressions: tokenizers, substring counts, Czech date parsing.
* ``sources``   -- table readers with declared schemas, JSON/CSV/text readers and writers,
  topic-message decoding and file-backed stream sources.
* ``operators`` -- reusable distributed building blocks: global positions without a
  single-task window, ranked top-k, exact-size sampling, equal-width histograms, seeded splits.
* ``plans``     -- the batch jobs: article statistics, word counts, ratings, weather,
  spend, hero co-appearances, the property graph, crawl ingest and the ML models.
* ``streaming`` -- Structured Streaming jobs: the article monitor and text-stream counts.
"""

__version__ = "0.1.0"

# Functions that run on executors (page parsing, JSON splitting, stream state) are
# pickled by value, so executors need no installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
