"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from shelftrail.session import register_module_by_value

register_module_by_value(__name__)
