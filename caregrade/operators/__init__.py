"""DataFrame transformations shared by scoring, audits and reports."""
