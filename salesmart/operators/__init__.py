"""DataFrame-to-DataFrame operators of the Silver and Gold layers and the reports."""
