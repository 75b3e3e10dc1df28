"""Text corpus preparation for model training: filtering, deduplication, scoring and layout.

Documents are rows with `doc_id` and `text` columns. The rest of the library does not import this
package.
"""
