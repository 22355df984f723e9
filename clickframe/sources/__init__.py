"""Sources and sinks: typed CSV and Parquet scans, pretrained vectors, NPZ
shards, per-file heads and block-sized Parquet writes."""
