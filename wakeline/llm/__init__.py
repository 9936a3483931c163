"""Operators that prepare a text corpus for training language models.

Operators read only the columns they name, so other columns never cause name collisions, and empty input gives empty
output. Unless documented otherwise, null text is treated as an empty string, null ids are passed through, and duplicate
rows each produce their own identical result. Invalid UTF-8 bytes are read as the replacement character U+FFFD.
"""

from wakeline.session import register_pickle_by_value

register_pickle_by_value(__name__)
