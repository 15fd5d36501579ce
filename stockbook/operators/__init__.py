"""DataFrame operators: reports, pages, audits, validation and command replay."""
