"""gradewise: a Spark-native toolkit for training and serving grade classifiers.

The library turns labelled tabular samples (for example wine laboratory
measurements with an expert grade) into a fitted multinomial logistic
regression, and scores new rows with it.  Every step is a DataFrame
operator, so the same code runs on a laptop and on a large cluster:

* ``gradewise.sources``   -- delimited-file readers and the upload parser
* ``gradewise.functions`` -- column expressions (header cleaning, number
  tokens, keyed and random splits)
* ``gradewise.operators`` -- preparation, profiling, metrics and model
  operators
* ``gradewise.plans``     -- end-to-end jobs built from the operators
* ``gradewise.streaming`` -- streaming scoring with exactly-once output
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
