"""labelflow: text classification and regression jobs on Spark DataFrames.

The package turns raw labelled lines (mail, reviews, news, numeric vectors)
into typed examples, hashed term-count and TF-IDF features, and fitted models
(naive Bayes, logistic and least-squares descent, elastic net, multinomial
logistic regression), then scores and evaluates whole tables.

Layout:

* ``functions``  column expressions: Java-style splitting, number parsing,
  hashing, reproducible splits, full-width folding.
* ``sources``    table readers, line parsers with quarantine, text-file round trips.
* ``operators``  DataFrame-in, DataFrame-out building blocks (text, features,
  models, metrics, preparation).
* ``plans``      end-to-end jobs over a folder of input tables.
* ``streaming``  Structured Streaming jobs over arriving mail.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
