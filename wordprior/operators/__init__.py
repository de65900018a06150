"""DataFrame-to-DataFrame transformations, independent of storage paths.

Documents have the columns ``doc_id``, ``text`` and, where known, ``label``. Each id is unique.
"""
