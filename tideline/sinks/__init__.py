"""Writers: text folders, keyed tables (files or JDBC), key-value hashes, topics."""
