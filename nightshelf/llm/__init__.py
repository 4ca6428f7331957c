"""Text preprocessing for language model training. Nothing else in the library imports this package.

Each operator has its own module, and `plans` applies them to a directory of tables. Unless an
operator documents otherwise, null text is treated as empty, duplicate rows are processed
independently, and empty input produces empty output. Other columns pass through, except that an
output column replaces an input column of the same name.
"""
