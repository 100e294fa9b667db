"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, tokenize and pack.

The operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row is a document and produces one output row, even if its id is null or the row is a duplicate;
- other columns are passed through, except that an output column overwrites an input column of the same name;
- empty input produces empty output.
"""
