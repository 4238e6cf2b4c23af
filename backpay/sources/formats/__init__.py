"""Per-file parsers that convert the bytes of an export into rows of text cells.

These modules run on executors. They depend only on the standard library and each other, so they
can be pickled by value with the task and the package need not be installed on the executors.
"""
