"""Training-data preparation: deduplication, filtering, scanning, encoding, formatting, packing.

Each module holds one operator with a general interface and, below it, the job that applies
the operator to the ``documents`` (or ``conversations``) table of a data folder.
"""
