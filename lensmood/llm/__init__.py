"""Operators that turn a web crawl into training data for language models.

They share three conventions:

- A word is a run of characters other than ASCII whitespace. A null text has no words.
- Every input row is a separate document, even if its id is null or duplicated.
- Input columns never conflict with an operator's internal columns. One named like an output column is replaced.

No code outside this package imports it.
"""
