"""Jobs that prepare text for training language models.

Nothing else in the library imports this package.
"""
