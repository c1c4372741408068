"""PII detection and redaction using regex patterns and a character-level BiLSTM-CRF."""
