"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions, and ``queries`` applies them to a
directory of tables. The rest of the library does not depend on this package.
"""
