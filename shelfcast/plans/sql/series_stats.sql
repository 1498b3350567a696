SELECT * FROM series_statistics
