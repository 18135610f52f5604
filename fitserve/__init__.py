"""Train tabular models on Spark and serve their predictions on streams.

The package is a set of small DataFrame -> DataFrame operators and the jobs built
from them:

* ``functions``  column expressions: strength bands, keyed split, request and
  response codecs.
* ``operators``  DataFrame operators: cleaning, metrics, model stages, the
  request protocol and the model registry.
* ``sources``    table, CSV-line, file-stream, Kafka and model-store I/O.
* ``plans``      end-to-end jobs: training, evaluation, batch scoring, backfills
  and reports.
* ``streaming``  Structured Streaming workers that answer prediction requests.

The caller owns the SparkSession; nothing here creates one.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
