"""Text corpus preprocessing for language model training.

* ``simhash``, ``repeats``: deduplication of near-duplicate documents, lines and passages.
* ``decontamination``, ``licenses``, ``urls``: benchmark overlap, license notices and URL blocklists.
* ``toxicity``, ``language``: character n-gram classifiers.
* ``quality``, ``text_statistics``: a kernel classifier over text statistics.
* ``pii``: format-preserving pseudonymisation of personal data.
* ``neighbours``: nearest-neighbour search over embeddings.
* ``search``: ranked lexical search.
* ``manifest``: a Merkle tree over all rows, with an inclusion proof for each.
* ``packing``: packing into fixed-length token sequences.
* ``queries``: entry points that run each of these on a directory of standard tables.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting
operators ignore other columns; operators that filter or rewrite the corpus preserve them,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
