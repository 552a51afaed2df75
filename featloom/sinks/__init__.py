"""Writers: delimited files, catalog tables, JDBC, key/value exports, taps."""
