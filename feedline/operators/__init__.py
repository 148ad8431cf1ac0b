"""DataFrame-to-DataFrame operators: record parsing, reports, topic audits, task spreading."""
