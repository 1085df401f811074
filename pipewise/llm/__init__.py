"""Operators that prepare text corpora for language-model training."""

from pipewise.session import ship_code

# Their functions travel to the Python workers with each task.
ship_code()
