"""Operations of a training-data pipeline on text, vectors, web pages and chats.

Every module offers an operator on DataFrames and a ``*_from_tables`` runner
``(spark, tables_dir)`` that applies it to a whole stored table.

Words are runs of characters other than the blank and U+0009 to U+000D. A
null text has no words. Extra input columns never clash with the columns an
operator works with: operators select what they need under names of their own.
"""
