"""Text features, word vectors and classifiers built on ``pyspark.ml``, with results returned as plain columns."""
