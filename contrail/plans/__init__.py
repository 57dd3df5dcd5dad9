"""Jobs: each reads its tables from a data folder and returns the result DataFrame.

A data folder holds one Parquet table per name (``flights.parquet``,
``position_events.parquet``, ``position_records.parquet``, ``snapshots.parquet``).
Jobs with side outputs (quarantine, text lines, a new table, a database) write them
under a fresh folder inside the session's shared checkpoint folder.
"""
