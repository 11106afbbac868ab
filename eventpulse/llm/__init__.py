"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other columns
may have any name. Invalid UTF-8 is decoded as the replacement character, unless the operator works
on raw bytes. Nothing else in the library depends on this package.
"""

from eventpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)
