"""PII detection and redaction: regexes generate candidate spans and gradient-boosted trees classify them."""
