"""Short-text classification on Apache Spark.

* ``functions``: column expressions for text, tokens and sparse vectors.
* ``operators``: DataFrame transformations such as dictionary building, vectorization and scoring.
* ``training``: linear SVM training on sharded examples.
* ``sources``: readers and writers for the text and table formats.
* ``plans``: end-to-end jobs, from input to persisted output.
* ``streaming``: jobs that update results incrementally as rows arrive.
* ``queries``: entry points that run the jobs on a directory of standard tables.
"""

__version__ = "0.3.0"
