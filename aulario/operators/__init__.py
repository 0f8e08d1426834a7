"""DataFrame-to-DataFrame operators that handle data skew, where one key holds most of the rows."""
