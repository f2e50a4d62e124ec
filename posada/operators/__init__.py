"""DataFrame-to-DataFrame operators: reports, billing, audits, sales, table maintenance."""
