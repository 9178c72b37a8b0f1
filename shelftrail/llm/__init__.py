"""Prepare text for training language models: filter, deduplicate, mix, tokenize and archive.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, they follow these conventions:

- Words are delimited by ASCII whitespace (space, and tab through carriage return). Null and empty
  texts have no words. Texts are never truncated.
- Each row is a document, including duplicate rows and rows with a null `doc_id`.
- Other columns pass through, including nulls. Output columns overwrite inputs of the same name.
- Empty input produces empty output with the usual schema.
- The input may be evaluated more than once, so it must be deterministic.

Nothing else in Shelftrail depends on this package.
"""
