"""Operators that turn raw web text into training data: filtering, deduplication, decontamination,
redaction, tokenization and archive input and output."""
