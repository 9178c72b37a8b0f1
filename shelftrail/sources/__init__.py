"""Where rows come from and go to: CSV feeds, Parquet databases, their copies and the catalog."""
