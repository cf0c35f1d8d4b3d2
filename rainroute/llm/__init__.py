"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take input column names as arguments. Those that add columns overwrite existing columns of the same name and
preserve all others. Tasks process rows in bounded batches but always load each text in full, so budget tens of bytes
of task memory per character of the longest text.
"""
