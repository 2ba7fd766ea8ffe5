"""DataFrame-to-DataFrame transformations.

They share four schemas:

* texts: ``id`` and any text or token columns, one row per id.
* entries: ``id, idx, value``, one row per element of a sparse vector.
* examples: ``id, label, features``, one row per id. ``features`` is an array of ``(idx, value)``
  in ascending index order, and a null ``label`` means unlabeled.
* dictionary: ``term, idx`` and usually ``df, idf``, one row per term.

Many operators scan their input more than once, so pass them stored or checkpointed tables.
"""
