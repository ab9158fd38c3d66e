"""Operators that turn a corpus of documents into training data: quality
rules and scores, near-duplicate and benchmark-passage removal, personal data,
web-page text, language-model scores, tokens, shards and token files."""
