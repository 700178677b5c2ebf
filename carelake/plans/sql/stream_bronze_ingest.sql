SELECT * FROM stream_bronze
