"""PII redaction for free text, nested records and JSON documents."""
