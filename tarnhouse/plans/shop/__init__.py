"""Web shop jobs: message ingestion, event parsing, and basket and sales reports."""
