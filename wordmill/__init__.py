"""wordmill: text analytics over large document collections on Apache Spark.

The package reads a crawled corpus (Parquet or JSON Lines), prepares tokens,
counts vocabulary, builds hashed TF-IDF features and Word2Vec embeddings,
trains logistic-regression classifiers and answers cosine-similarity searches.
Everything is expressed with DataFrames, Spark SQL and ``pyspark.ml`` so that
Catalyst plans it and the executors do the work.

Layout:

* ``sources``    - reading tables, JSON Lines feeds and stored vectors
* ``functions``  - column expressions (tokens, hashing, cosine, labels, ...)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
