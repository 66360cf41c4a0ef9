"""Writers: Parquet datasets partitioned by year, and database tables over JDBC."""
