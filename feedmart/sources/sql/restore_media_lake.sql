-- Every archived media file with its size.
SELECT path, octet_length(content) AS size_bytes FROM media_files
