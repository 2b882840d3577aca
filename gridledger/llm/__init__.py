"""Operators that prepare a text corpus for training a language model.

Each module contains one operator and documents how it handles nulls, empty strings and duplicate rows.
Empty input always produces empty output. Operators read only their documented columns, so extra columns
never cause name collisions; operators that filter or rewrite documents preserve all input columns.
Offsets are zero-based and measured in code points, and end offsets are exclusive.
"""
