"""PII detection using regex patterns and a skip-chain conditional random field (CRF)."""
