"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

from gaugehouse.session import register_module_by_value

register_module_by_value(__name__)
