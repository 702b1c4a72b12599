"""Operators that turn a corpus of documents into training data: filtering, de-duplication, scoring, formatting, packing."""

from masterkit.session import ship_with_tasks

ship_with_tasks(__name__)
