"""Writers: the warehouse store, CSV exports, raw landing files and JDBC export."""
